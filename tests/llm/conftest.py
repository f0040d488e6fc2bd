import pytest


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: empty, blank, null, very long, with control characters, repeated."""
    return [None, "", " \t\n", "a", "x y", "é" * 3000, "word " * 30000, "\x00\x0b odd \x85 text", "same text here now", "same text here now", "Same  TEXT here\nnow"]
