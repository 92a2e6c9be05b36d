"""Reference data for migration statistics: periods, age bands, visas, regions and map colour classes."""

from typing import NamedTuple


class YearRange(NamedTuple):
    """An inclusive range of calendar years."""

    first: int
    last: int

    @property
    def years(self) -> range:
        """All years in the range."""
        return range(self.first, self.last + 1)

    def covers(self, column: str) -> str:
        """Return a SQL predicate that checks whether a year column is within the range."""
        return f"{column} BETWEEN {self.first} AND {self.last}"


CALENDAR_YEARS = YearRange(2013, 2026)
DASHBOARD_YEARS = YearRange(2013, 2023)
FISCAL_YEAR_FIRST_MONTH = 7

# Category trees have no date, so their facts are assigned to this year.
EXPORTS_YEAR = 2023

# Job statuses in the run log.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Genders as (code, name), in key order.
GENDERS = (("M", "Male"), ("F", "Female"), ("O", "Other"), ("U", "Unknown"))

# Age bands as (code, min age, max age, generation), in key order.
AGE_BANDS = (
    ("0-9", 0, 9, "Gen Alpha"),
    ("10-19", 10, 19, "Gen Z"),
    ("20-29", 20, 29, "Gen Z/Millennial"),
    ("30-39", 30, 39, "Millennial"),
    ("40-49", 40, 49, "Gen X"),
    ("50-59", 50, 59, "Gen X"),
    ("60-69", 60, 69, "Baby Boomer"),
    ("70+", 70, 120, "Silent/Greatest"),
)

# Maps source age labels to bands: five-year labels to their decade, and the oldest to the last band.
AGE_BAND_BY_LABEL = {
    **{f"{age}-{age + 4} years": AGE_BANDS[age // 10][0] for age in range(0, 75, 5)},
    "65+ years": "70+",
    "75+ years": "70+",
}

# Visa types as (code, name, category, description), in key order.
VISA_TYPES = (
    ("WORK", "Work Visa", "Temporary", "Lets the holder take a job for a limited time"),
    ("STUDENT", "Student Visa", "Temporary", "Lasts as long as a course of study"),
    ("RESIDENT", "Resident Visa", "Permanent", "Grants the right to stay indefinitely"),
    (
        "VISITOR",
        "Visitor Visa",
        "Temporary",
        "A holiday or another brief stay, without work",
    ),
    (
        "FAMILY",
        "Family Visa",
        "Permanent",
        "Joining a partner or relative who lives in the country",
    ),
    (
        "BUSINESS",
        "Business Visa",
        "Temporary",
        "Trading, investing or running a company",
    ),
    (
        "SKILLED",
        "Skilled Migrant",
        "Permanent",
        "Settling on the strength of qualifications or experience",
    ),
    ("OTHER", "Other", "Other", "Any permit that fits none of the types above"),
)

# Non-visa labels in a feed's visa column, and the fallback for unknown labels, as (code, name, category).
NON_VISA_LABELS = (
    ("CITIZENS", "Citizens", "No visa"),
    ("TOTAL", "Published total", "Subtotal"),
)
UNCLASSIFIED_VISA = ("UNCLASSIFIED", "Unclassified", "Unknown")

# Default visa labels for a country's profile, in axis order. A feed may use its own labels instead.
VISA_AXES = ("Citizens", "Visitor", "Work", "Student", "Resident", "Other")

# The label of a published total, and the keywords that mark a label as a subtotal instead of a country.
TOTAL_LABEL = "TOTAL"
SUBTOTAL_KEYWORDS = (
    "asia",
    "europe",
    "americas",
    "africa",
    "oceania",
    "middle east",
    "not stated",
    "total",
    "all",
    "other",
)

# The parent node of the bands in an age tree, and the bands in each segment.
AGE_ROOT = "age"
WORKING_AGE_BANDS = ("20-29", "30-39", "40-49")
YOUNG_ADULT_BANDS = ("20-29", "30-39")

# The lower bounds of colour classes 1 to 8 on the map and the treemap.
COLOUR_THRESHOLDS = (10, 50, 200, 1000, 2000, 4000, 5000, 10000)

# Fallback region and continent for countries with no mapping in the lookup.
FALLBACK_REGION = "Other"

# Default (country, region, continent) rows, used when no country lookup is provided.
DEFAULT_REGIONS = (
    ("China", "East Asia", "Asia"),
    ("India", "South Asia", "Asia"),
    ("Philippines", "Southeast Asia", "Asia"),
    ("United Kingdom", "Northern Europe", "Europe"),
    ("Australia", "Oceania", "Oceania"),
    ("United States of America", "North America", "North America"),
    ("South Africa", "Southern Africa", "Africa"),
    ("Germany", "Western Europe", "Europe"),
    ("Japan", "East Asia", "Asia"),
    ("South Korea", "East Asia", "Asia"),
    ("Korea, Republic of", "East Asia", "Asia"),
    ("Vietnam", "Southeast Asia", "Asia"),
    ("Malaysia", "Southeast Asia", "Asia"),
    ("Thailand", "Southeast Asia", "Asia"),
    ("Indonesia", "Southeast Asia", "Asia"),
    ("Singapore", "Southeast Asia", "Asia"),
    ("France", "Western Europe", "Europe"),
    ("Canada", "North America", "North America"),
    ("Brazil", "South America", "South America"),
    ("New Zealand", "Oceania", "Oceania"),
    ("Afghanistan", "South Asia", "Asia"),
    ("Russia", "Eastern Europe", "Europe"),
    ("Mexico", "North America", "North America"),
    ("Argentina", "South America", "South America"),
)

# Default country name aliases for GDP tables, also used when no country lookup is provided.
DEFAULT_GDP_NAMES = {
    "United States of America": "United States",
    "Czech Republic": "Czechia",
    "Republic of the Congo": "Congo",
    "Democratic Republic of the Congo": "Democratic Republic of Congo",
    "United Republic of Tanzania": "Tanzania",
    "Macedonia": "North Macedonia",
    "Côte d'Ivoire": "Cote d'Ivoire",
    "Ivory Coast": "Cote d'Ivoire",
}
