"""Job parameters and fixed lookup values."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Parameters shared by the analyses.

    year_from, year_to: inclusive range of seasons analysed.
    min_age: minimum driver age in a season (season year minus birth year).
    top_n: size of every top list (drivers, constructors, leaderboards).
    podium_max: worst finishing position that still counts as a podium.
    recent_seasons: number of latest seasons that get leaderboard frames.
    """

    year_from: int = 2000
    year_to: int = 2024
    min_age: int = 18
    top_n: int = 10
    podium_max: int = 3
    recent_seasons: int = 5


DEFAULT_PARAMS = Params()

# Driver nationality (demonym) to ISO 3166-1 alpha-3 country code. Matching is
# exact and case-sensitive; anything else has no country.
NATIONALITY_TO_ISO3: tuple[tuple[str, str], ...] = (
    ("British", "GBR"), ("German", "DEU"), ("Finnish", "FIN"), ("French", "FRA"),
    ("Australian", "AUS"), ("Brazilian", "BRA"), ("Spanish", "ESP"), ("Austrian", "AUT"),
    ("Italian", "ITA"), ("Dutch", "NLD"), ("Canadian", "CAN"), ("American", "USA"),
    ("Mexican", "MEX"), ("Polish", "POL"), ("Hungarian", "HUN"), ("Danish", "DNK"),
    ("Swedish", "SWE"), ("Swiss", "CHE"), ("Belgian", "BEL"), ("Japanese", "JPN"),
    ("Russian", "RUS"), ("Chinese", "CHN"), ("Indian", "IND"), ("Colombian", "COL"),
    ("Venezuelan", "VEN"), ("Monegasque", "MCO"), ("New Zealander", "NZL"),
    ("Argentine", "ARG"), ("Portuguese", "PRT"), ("Czech", "CZE"), ("Thai", "THA"),
    ("South African", "ZAF"), ("Malaysian", "MYS"), ("Indonesian", "IDN"),
    ("Irish", "IRL"), ("Chilean", "CHL"), ("Uruguayan", "URY"), ("Korean", "KOR"),
    ("Singaporean", "SGP"), ("American-Italian", "USA"), ("Rhodesian", "ZWE"),
    ("East German", "DEU"), ("Zimbabwean", "ZWE"), ("Liechtensteiner", "LIE"),
)

# Text that marks a missing value anywhere inside a cell of the raw exports.
MISSING_MARK = "\\N"
