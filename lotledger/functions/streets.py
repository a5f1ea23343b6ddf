"""Street name normalisation and fuzzy matching to handle abbreviations and typos."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Street types and their common abbreviations.
STREET_TYPES = {
    "AVENUE": ("AVE", "AV"),
    "BOULEVARD": ("BLVD", "BVD"),
    "CIRCUIT": ("CCT",),
    "CLOSE": ("CL",),
    "COURT": ("CT", "CRT"),
    "CRESCENT": ("CRES", "CR"),
    "DRIVE": ("DR", "DRV"),
    "ESPLANADE": ("ESP",),
    "GROVE": ("GR",),
    "HIGHWAY": ("HWY",),
    "LANE": ("LN",),
    "PARADE": ("PDE",),
    "PARKWAY": ("PKWY",),
    "PLACE": ("PL",),
    "ROAD": ("RD",),
    "SQUARE": ("SQ",),
    "STREET": ("ST",),
    "TERRACE": ("TCE",),
    "WAY": ("WY",),
}


def normalise_street_name(name: Column | str) -> Column:
    """Uppercase the name, remove full stops and apostrophes, and separate words with single spaces."""
    return F.trim(
        F.regexp_replace(
            F.translate(F.upper(name), ".'’", ""), r"[^\p{L}\p{M}\p{N}]+", " "
        )
    )


def extract_street_type(normalised_name: Column) -> Column:
    """Return the canonical street type for the last word of a multi-word name, or null if there is none."""
    canonical_types = {
        token: street_type
        for street_type, abbrevs in STREET_TYPES.items()
        for token in (street_type, *abbrevs)
    }
    lookup = F.str_to_map(
        F.lit(
            ",".join(
                f"{token}:{street_type}"
                for token, street_type in canonical_types.items()
            )
        )
    )
    return F.when(
        normalised_name.contains(" "),
        F.try_element_at(lookup, F.substring_index(normalised_name, " ", -1)),
    )


def extract_street_stem(normalised_name: Column, street_type: Column) -> Column:
    """Return the name with its street type suffix and all spaces removed."""
    return F.replace(
        F.when(street_type.isNull(), normalised_name).otherwise(
            F.regexp_replace(normalised_name, " [^ ]+$", "")
        ),
        F.lit(" "),
    )


def typo_patterns(stem: Column, position: Column) -> Column:
    """Generate wildcard patterns for a single edit at `position`, from 1 to the stem length plus one.

    Two stems share a pattern if and only if they are within one letter insertion, deletion,
    substitution or adjacent transposition. Digits are never edited, since 11TH and 12TH are
    different streets. Patterns that do not apply are null.
    """
    prefix = F.left(stem, position - 1)
    char = F.substr(stem, position, F.lit(1))
    next_char = F.substr(stem, position + 1, F.lit(1))
    is_non_digit = char.rlike(r"\D")
    transposition = F.concat(
        F.lit("~"), F.least(char, next_char), F.greatest(char, next_char)
    )
    return F.array(
        F.concat(prefix, F.lit("?"), F.substr(stem, position)),
        F.when(
            is_non_digit, F.concat(prefix, F.lit("?"), F.substr(stem, position + 1))
        ),
        F.when(
            is_non_digit & next_char.rlike(r"\D"),
            F.concat(prefix, transposition, F.substr(stem, position + 2)),
        ),
    )
