"""Default picklist profiles for a new installation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfready.operators.profiles import Profile, build_profile_table

# Location IDs for the main stacks and the art library.
MAIN_LOCATIONS = (
    6,
    7,
    13,
    20,
    21,
    22,
    24,
    46,
    84,
    96,
    138,
    140,
    142,
    144,
    163,
    165,
    171,
    195,
    197,
    204,
    214,
    217,
    221,
    229,
    250,
    281,
    287,
    372,
    419,
    444,
    446,
    448,
    450,
    468,
    492,
    523,
)
ART_LOCATIONS = (123, 129, 273, 423)

# Language codes handled by the cataloguing teams.
WESTERN_LANGUAGES = ("eng", "fre", "ger", "ita", "dut", "rum", "lat")
IBERIAN_LANGUAGES = ("spa", "por", "cat")
ROMAN_SCRIPT_LANGUAGES = (
    *WESTERN_LANGUAGES,
    *IBERIAN_LANGUAGES,
    "pol",
    "hun",
    "cze",
    "swe",
    "nor",
    "fin",
    "dan",
)
CYRILLIC_LANGUAGES = ("rus", "aze", "bul", "ukr", "srp", "bel", "bos", "cnr", "geo")
CJK = ("chi", "jpn", "kor")


def build_standard_profiles(shelf_location: DataFrame) -> DataFrame:
    """Build a ``report_profiles`` table from the standard profile definitions."""

    def get_location_kwargs(*location_ids: int) -> dict[str, list[str]]:
        rows = shelf_location.where(F.col("location_id").isin(*location_ids)).collect()
        return {"location_codes": sorted(row.location_code for row in rows)}

    main_locations = get_location_kwargs(*MAIN_LOCATIONS)
    art_locations = get_location_kwargs(*ART_LOCATIONS)
    any_language = {"languages": ["zzz"], "exclude_languages": True}
    keep_all = {"isbn_mode": "any", "keep_rule": "all"}
    return build_profile_table(
        shelf_location,
        Profile("roman", ROMAN_SCRIPT_LANGUAGES, **main_locations),
        Profile(
            "latin",
            WESTERN_LANGUAGES,
            **get_location_kwargs(13, 520),
            isbn_mode="raw",
            keep_rule="all"
        ),
        Profile(
            "latin_american",
            IBERIAN_LANGUAGES,
            **main_locations,
            **keep_all,
            with_vendor=True
        ),
        Profile("turkish", ["tur"], **main_locations),
        Profile("arabic", ["ara"], **main_locations, keep_rule="member_good_level"),
        Profile("persian", ["per"], **main_locations),
        Profile(
            "cyrillic",
            CYRILLIC_LANGUAGES,
            **get_location_kwargs(*MAIN_LOCATIONS, *ART_LOCATIONS)
        ),
        Profile(
            "greek", ["gre", "grc"], **main_locations, keep_rule="member_or_not_full"
        ),
        Profile("hebrew", ["heb"], **main_locations, **keep_all),
        Profile("cjk_art", CJK, **art_locations),
        Profile("cjk", ["chi", "jpn"], **get_location_kwargs(392, 419)),
        Profile("art", CJK, exclude_languages=True, **art_locations),
        Profile(
            "dvd",
            **any_language,
            **get_location_kwargs(*MAIN_LOCATIONS, 465),
            format_prefix="g",
            member_rule="dvd"
        ),
        Profile(
            "recap",
            **any_language,
            **get_location_kwargs(419, 423),
            member_rule="recap"
        ),
    )
