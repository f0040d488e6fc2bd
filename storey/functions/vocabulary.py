"""Tag vocabulary of the indoor map schema.

These word lists decide which OpenStreetMap tags become features and how they
are classified.  They are data, stated in the order the schema lists them.
"""

from __future__ import annotations

# Accepted POI values per key, in the schema's order (duplicates as listed).
POI_VALUES = {
    "aerialway": ["station"],
    "aeroway": ["gate"],
    "amenity": [
        "ticket_validator", "photo_booth", "bench", "car_rental", "piano", "bureau_de_change", "vending_machine",
        "arts_centre", "atm", "bank", "bar", "bbq", "bicycle_parking", "bicycle_rental", "biergarten",
        "bus_station", "cafe", "charging_station", "cinema", "clinic", "college", "community_centre", "courthouse",
        "dentist", "doctors", "drinking_water", "fast_food", "ferry_terminal", "fire_station", "food_court", "fuel",
        "grave_yard", "hospital", "ice_cream", "kindergarten", "library", "marketplace", "motorcycle_parking",
        "nightclub", "nursing_home", "parking", "pharmacy", "place_of_worship", "police", "parcel_locker",
        "post_box", "post_office", "prison", "pub", "public_building", "recycling", "restaurant", "school",
        "shelter", "swimming_pool", "taxi", "telephone", "theatre", "toilets", "townhall", "university",
        "veterinary", "waste_basket",
    ],
    "barrier": ["bollard", "border_control", "cycle_barrier", "gate", "lift_gate", "sally_port", "stile", "toll_booth"],
    "building": ["dormitory"],
    "highway": ["bus_stop", "elevator"],
    "historic": ["monument", "castle", "ruins"],
    "landuse": ["basin", "brownfield", "cemetery", "reservoir", "winter_sports"],
    "leisure": [
        "amusement_arcade", "dog_park", "escape_game", "garden", "golf_course", "ice_rink", "hackerspace", "marina",
        "miniature_golf", "park", "pitch", "playground", "sports_centre", "stadium", "swimming_area",
        "swimming_pool", "water_park",
    ],
    "office": [
        "accountant", "advertising_agency", "architect", "association", "bail_bond_agent", "charity", "company",
        "construction_company", "consulting", "cooperative", "courier", "coworking", "diplomatic",
        "educational_institution", "employment_agency", "energy_supplier", "engineer", "estate_agent", "financial",
        "financial_advisor", "forestry", "foundation", "geodesist", "government", "graphic_design", "guide",
        "harbour_master", "health_insurance", "insurance", "interior_design", "it", "lawyer", "logistics",
        "marketing", "moving_company", "newspaper", "ngo", "notary", "physician", "political_party",
        "private_investigator", "property_management", "publisher", "quango", "religion", "research", "security",
        "surveyor", "tax_advisor", "taxi", "telecommunication", "therapist", "translator", "travel_agent",
        "tutoring", "union", "university", "water_utility", "web_design", "wedding_planner",
    ],
    "railway": ["halt", "station", "subway_entrance", "train_station_entrance", "tram_stop"],
    "shop": [
        "e-cigarette", "leather", "variety_store", "fashion_accessories", "houseware", "seafood", "pastry",
        "cheese", "kitchen", "ticket", "frame", "tea", "locksmith", "accessories", "alcohol", "antiques", "art",
        "bag", "bakery", "beauty", "bed", "beverages", "bicycle", "books", "boutique", "butcher", "camera", "car",
        "car_repair", "car_parts", "carpet", "charity", "chemist", "chocolate", "clothes", "coffee", "computer",
        "confectionery", "convenience", "copyshop", "cosmetics", "deli", "delicatessen", "department_store",
        "doityourself", "dry_cleaning", "electronics", "erotic", "fabric", "florist", "frozen_food", "furniture",
        "garden_centre", "general", "gift", "greengrocer", "hairdresser", "hardware", "hearing_aids", "hifi",
        "ice_cream", "interior_decoration", "jewelry", "kiosk", "lamps", "laundry", "locksmith", "mall", "massage",
        "mobile_phone", "motorcycle", "music", "musical_instrument", "newsagent", "optician", "outdoor", "paint",
        "perfume", "perfumery", "pet", "photo", "second_hand", "shoes", "sports", "stationery", "supermarket",
        "tailor", "tattoo", "ticket", "tobacco", "toys", "travel_agency", "video", "video_games", "watches",
        "weapons", "wholesale", "wine",
    ],
    "craft": ["caterer", "shoemaker", "tailor", "brewery", "confectionery", "dressmaker", "electronics_repair"],
    "entrance": ["yes", "main", "staircase", "home", "service", "emergency", "exit", "shop", "building"],
    "exhibit": ["artwork", "history"],
    "door": ["yes", "no", "hinged", "sliding", "overhead"],
    "emergency": ["defibrillator", "phone", "fire_extinguisher"],
    "sport": [
        "american_football", "archery", "athletics", "australian_football", "badminton", "baseball", "basketball",
        "beachvolleyball", "billiards", "bmx", "boules", "bowls", "boxing", "canadian_football", "canoe", "chess",
        "climbing", "climbing_adventure", "cricket", "cricket_nets", "croquet", "curling", "cycling", "disc_golf",
        "diving", "dog_racing", "equestrian", "fatsal", "field_hockey", "free_flying", "gaelic_games", "golf",
        "gymnastics", "handball", "hockey", "horse_racing", "horseshoes", "ice_hockey", "ice_stock", "judo",
        "karting", "korfball", "long_jump", "model_aerodrome", "motocross", "motor", "multi", "netball",
        "orienteering", "paddle_tennis", "paintball", "paragliding", "pelota", "racquet", "rc_car", "rowing",
        "rugby", "rugby_league", "rugby_union", "running", "sailing", "scuba_diving", "shooting",
        "shooting_range", "skateboard", "skating", "skiing", "soccer", "surfing", "swimming", "table_soccer",
        "table_tennis", "team_handball", "tennis", "toboggan", "volleyball", "water_ski", "yoga",
    ],
    "tourism": [
        "alpine_hut", "aquarium", "artwork", "attraction", "bed_and_breakfast", "camp_site", "caravan_site",
        "chalet", "gallery", "guest_house", "hostel", "hotel", "information", "motel", "museum", "picnic_site",
        "theme_park", "viewpoint", "zoo",
    ],
    "waterway": ["dock"],
}

# Order in which POI keys are tried; the first key with an accepted value wins.
POI_KEY_ORDER = [
    "aerialway", "aeroway", "amenity", "barrier", "craft", "door", "emergency", "entrance", "exhibit", "building",
    "highway", "historic", "landuse", "leisure", "office", "railway", "shop", "sport", "tourism", "waterway",
]

# Indoor polygon, wall and stair tables: key -> accepted values, keys in trial order.
INDOOR_POLYGON_VALUES = {"indoor": ["level", "area", "room", "corridor", "column"], "public_transport": ["platform"]}
INDOOR_LINE_VALUES = {"indoor": ["wall"]}
STEPS_VALUES = {"highway": ["steps"]}

# Keys whose presence makes an indoor polygon a point of interest.
POI_FLAG_KEYS = ["amenity", "shop", "craft", "leisure", "office", "sport", "tourism", "exhibit", "door"]

# Indoor classes that are merged into open areas.
OPEN_CLASSES = ["area", "corridor", "platform"]

# Display classes: class -> subclasses, in the schema's order.  The station
# entries need the mapping key as well (see classify in taxonomy.py).
CLASS_SUBCLASSES = [
    ("shop", [
        "accessories", "antiques", "beauty", "bed", "boutique", "camera", "carpet", "charity", "chemist",
        "chocolate", "coffee", "computer", "convenience", "confectionery", "copyshop", "cosmetics",
        "garden_centre", "doityourself", "erotic", "electronics", "fabric", "florist", "frozen_food", "furniture",
        "video_games", "video", "general", "gift", "hardware", "hearing_aids", "hifi", "interior_decoration",
        "jewelry", "kiosk", "locksmith", "lamps", "mall", "massage", "motorcycle", "mobile_phone", "newsagent",
        "optician", "outdoor", "paint", "perfumery", "perfume", "pet", "photo", "second_hand", "shoes", "sports",
        "stationery", "tailor", "tattoo", "ticket", "tobacco", "toys", "travel_agency", "watches", "weapons",
        "wholesale", "tea", "frame", "e-cigarette", "variety_store", "fashion_accessories", "houseware",
        "ice_cream", "pastry",
    ]),
    ("bank", ["bank", "bureau_de_change", "atm"]),
    ("office", [
        "accountant", "advertising_agency", "architect", "association", "bail_bond_agent", "charity", "company",
        "construction_company", "consulting", "cooperative", "courier", "coworking", "diplomatic",
        "educational_institution", "employment_agency", "energy_supplier", "engineer", "estate_agent", "financial",
        "financial_advisor", "forestry", "foundation", "geodesist", "government", "graphic_design", "guide",
        "harbour_master", "health_insurance", "insurance", "interior_design", "it", "lawyer", "logistics",
        "marketing", "moving_company", "newspaper", "ngo", "notary", "physician", "political_party",
        "private_investigator", "property_management", "publisher", "quango", "religion", "research", "security",
        "surveyor", "tax_advisor", "taxi", "telecommunication", "therapist", "translator", "travel_agent",
        "tutoring", "union", "university", "water_utility", "web_design", "wedding_planner",
    ]),
    ("town_hall", ["townhall", "public_building", "courthouse", "community_centre"]),
    ("golf", ["golf", "golf_course", "miniature_golf"]),
    ("fast_food", ["fast_food", "food_court"]),
    ("park", ["park", "bbq"]),
    ("bus", ["bus_stop", "bus_station"]),
    ("railway", ["halt", "tram_stop", "subway"]),  # plus station under key railway
    ("aerialway", []),  # station under key aerialway
    ("entrance", ["subway_entrance", "train_station_entrance"]),
    ("campsite", ["camp_site", "caravan_site"]),
    ("laundry", ["laundry", "dry_cleaning"]),
    ("grocery", ["supermarket", "deli", "delicatessen", "department_store", "greengrocer", "marketplace", "cheese", "seafood"]),
    ("library", ["books", "library"]),
    ("college", ["university", "college"]),
    ("lodging", ["hotel", "motel", "bed_and_breakfast", "guest_house", "hostel", "chalet", "alpine_hut", "dormitory"]),
    ("post", ["post_box", "post_office", "parcel_locker"]),
    ("cafe", ["cafe"]),
    ("school", ["school", "kindergarten"]),
    ("alcohol_shop", ["alcohol", "beverages", "wine"]),
    ("bar", ["bar", "nightclub"]),
    ("harbor", ["marina", "dock"]),
    ("car", ["car", "car_repair", "car_parts", "taxi"]),
    ("hospital", ["hospital", "nursing_home", "clinic"]),
    ("cemetery", ["grave_yard", "cemetery"]),
    ("attraction", ["attraction", "viewpoint"]),
    ("beer", ["biergarten", "pub"]),
    ("music", ["music", "musical_instrument"]),
    ("stadium", ["american_football", "stadium", "soccer"]),
    ("art_gallery", ["art", "artwork", "gallery", "arts_centre"]),
    ("clothing_store", ["bag", "clothes", "leather"]),
    ("swimming", ["swimming_area", "swimming"]),
    ("castle", ["castle", "ruins"]),
    ("fuel", ["fuel", "charging_station"]),
    ("telephone", ["telephone", "phone"]),
    ("vending_machine", ["vending_machine"]),
    ("information", ["information"]),
]
# Classes whose rule is "subclass station under this mapping key".
STATION_CLASS_KEYS = {"railway": "railway", "aerialway": "aerialway"}

# Label priority per class; lower is more important.  Others get 1000 and an
# unnamed POI (name exactly '') gets 2000.
CLASS_PRIORITY = {
    "telephone": 10, "information": 10, "bank": 50, "office": 70, "shop": 100, "clothing_store": 100,
    "grocery": 100, "fast_food": 100, "laundry": 200, "cafe": 300, "bar": 300, "beer": 300,
    "vending_machine": 700, "entrance": 800,
}
DEFAULT_PRIORITY = 1000
UNNAMED_PRIORITY = 2000

# Transit stop modes, best first.
STOP_MODES = ["subway", "tram_stop", "bus_station", "bus_stop"]

# Subclasses replaced by a detail column in the POI layer.
DETAIL_SUBCLASS = {
    "information": "information",
    "place_of_worship": "religion",
    "pitch": "sport",
    "vending_machine": "vending",
}

# Extra keys kept in tag maps besides the mapping and column keys.
INCLUDED_TAG_KEYS = [
    "opening_hours", "opening_hours:url", "website", "contact:website", "facebook", "contact:facebook", "phone",
    "contact:phone", "wheelchair", "vending", "male", "female", "changing_table", "panoramax",
]
COLUMN_TAG_KEYS = [
    "level", "repeat_on", "ref", "name", "name:en", "name:de", "access", "room", "station", "funicular",
    "information", "uic_ref", "religion", "layer", "sport", "operator", "network", "brand", "vending", "conveying",
]


def poi_pairs() -> list[tuple[str, str]]:
    """Distinct accepted (key, value) POI pairs."""
    seen: list[tuple[str, str]] = []
    for key in POI_KEY_ORDER:
        for value in POI_VALUES[key]:
            if (key, value) not in seen:
                seen.append((key, value))
    return seen


def kept_tag_keys() -> list[str]:
    """Exact keys that tag pruning keeps (keys starting with 'name:' are kept too)."""
    keys = list(POI_KEY_ORDER) + ["indoor", "public_transport", "highway"]
    keys += COLUMN_TAG_KEYS + ["area", "type"] + INCLUDED_TAG_KEYS + ["int_name", "name_int"]
    out: list[str] = []
    for k in keys:
        if k not in out:
            out.append(k)
    return out
