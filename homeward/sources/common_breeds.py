"""Reference data for the built-in breed rules."""

from typing import NamedTuple


class BreedGroup(NamedTuple):
    """A breed group and the keywords that map to it."""

    name: str
    keywords: tuple[str, ...]
    whole_text: bool = False


# Abbreviations used by shelter staff and their canonical spellings, applied in order.
REWRITES = (
    ("am pit bull ter", "american pit bull terrier"),
    ("am pit bull", "american pit bull terrier"),
    ("amstaff", "american staffordshire terrier"),
    ("american staffordshire", "american staffordshire terrier"),
    ("staffordshire", "staffordshire terrier"),
    ("lab", "labrador retriever"),
    ("golden", "golden retriever"),
    ("gsd", "german shepherd"),
    ("chi", "chihuahua"),
    ("chihuahua shorthair", "chihuahua"),
    ("chihuahua longhair", "chihuahua"),
    ("miniature pinscher", "min pin"),
    ("wire hair", "wirehaired"),
    ("plott hound", "plott"),
    ("rhod ridgeback", "rhodesian ridgeback"),
    ("pbgv", "petit basset griffon vendeen"),
)

# Breed groups for the training table, in priority order.
TRAINING_GROUPS = (
    BreedGroup(
        "Cat",
        (
            "domestic shorthair",
            "domestic longhair",
            "domestic medium hair",
            "siamese",
            "persian",
            "maine coon",
            "ragdoll",
            "bengal",
            "snowshoe",
            "manx",
        ),
    ),
    BreedGroup(
        "Mixed Breed (General)",
        ("mix", "unknown mix", "mixed breed", "mixed"),
        whole_text=True,
    ),
    BreedGroup(
        "Pit Bull / Bully",
        ("pit bull", "staffordshire terrier", "bull terrier", "bulldog", "boxer"),
    ),
    BreedGroup("Labrador / Retriever", ("retriever",)),
    BreedGroup("German Shepherd", ("german shepherd",)),
    BreedGroup(
        "Small Breed",
        (
            "chihuahua",
            "dachshund",
            "min pin",
            "miniature pinscher",
            "miniature poodle",
            "miniature schnauzer",
            "lhasa apso",
            "pomeranian",
            "papillon",
            "yorkshire terrier",
            "maltese",
            "shih tzu",
            "pekingese",
            "pug",
        ),
    ),
    BreedGroup(
        "Hound",
        (
            "beagle",
            "basset hound",
            "bloodhound",
            "coonhound",
            "plott",
            "foxhound",
            "greyhound",
            "whippet",
            "saluki",
            "black mouth cur",
            "rhodesian ridgeback",
            "pharaoh hound",
            "harrier",
            "black / tan hound",
            "petit basset griffon vendeen",
        ),
    ),
    BreedGroup(
        "Working Breed",
        (
            "rottweiler",
            "doberman",
            "mastiff",
            "great dane",
            "great pyrenees",
            "saint bernard",
            "bernese mountain dog",
            "newfoundland",
            "akita",
            "husky",
            "alaskan malamute",
            "cane corso",
            "chow chow",
        ),
    ),
    BreedGroup(
        "Herding Breed",
        (
            "collie",
            "australian shepherd",
            "australian kelpie",
            "cattle dog",
            "heeler",
            "belgian malinois",
            "shetland sheepdog",
            "corgi",
        ),
    ),
    BreedGroup("Terrier (non-bully)", ("terrier",)),
    BreedGroup("Toy Breed", ("toy poodle", "poodle toy")),
    BreedGroup(
        "Sporting Breed", ("pointer", "setter", "spaniel", "vizsla", "weimaraner")
    ),
    BreedGroup(
        "Other Regional / Primitive",
        ("catahoula", "carolina dog", "blue lacy", "shiba inu"),
    ),
    BreedGroup("German Shepherd", ("shepherd",)),
    BreedGroup("Small Breed", ("poodle", "schnauzer")),
    BreedGroup("Mixed Breed (General)", ("mix",)),
)

# Breed groups for the intake form, in priority order.
FORM_GROUPS = (
    BreedGroup("Pit Bull / Bully", ("pit bull", "staffordshire", "bulldog", "boxer")),
    BreedGroup("Labrador / Retriever", ("labrador", "retriever")),
    BreedGroup("German Shepherd", ("german shepherd",)),
    BreedGroup(
        "Small Breed",
        (
            "chihuahua",
            "dachshund",
            "min pin",
            "miniature pinscher",
            "miniature poodle",
            "miniature schnauzer",
            "lhasa apso",
            "pomeranian",
            "papillon",
            "yorkshire",
            "maltese",
            "shih tzu",
            "pekingese",
            "pug",
        ),
    ),
    BreedGroup(
        "Hound",
        (
            "beagle",
            "hound",
            "plott",
            "whippet",
            "rhodesian ridgeback",
            "harrier",
            "black mouth cur",
        ),
    ),
    BreedGroup(
        "Herding Breed",
        (
            "collie",
            "australian shepherd",
            "australian kelpie",
            "australian cattle dog",
            "heeler",
            "belgian malinois",
            "shetland sheepdog",
            "corgi",
        ),
    ),
    BreedGroup(
        "Working Breed",
        (
            "rottweiler",
            "doberman",
            "mastiff",
            "great dane",
            "great pyrenees",
            "saint bernard",
            "bernese mountain dog",
            "newfoundland",
            "akita",
            "husky",
            "alaskan malamute",
            "cane corso",
            "chow chow",
        ),
    ),
    BreedGroup(
        "Terrier (non-bully)", ("terrier", "jack russell", "airedale", "west highland")
    ),
    BreedGroup("Toy Breed", ("toy poodle", "poodle toy")),
    BreedGroup(
        "Sporting Breed", ("pointer", "setter", "spaniel", "vizsla", "weimaraner")
    ),
    BreedGroup(
        "Other Regional / Primitive",
        ("catahoula", "carolina dog", "blue lacy", "shiba inu"),
    ),
    BreedGroup("Mixed Breed (General)", ("mix",)),
)
