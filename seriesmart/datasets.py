"""Snapshot dataset constants used by the built-in queries. Edit these to report on other datasets."""

HOUSEHOLDS = "QH"
WORKPLACES = "QW"
VACANCIES = "VR"

AS_REPORTED = "R"
NATIONAL_AREA = 1
HEADLINE_SERIES = "QHA000000000002"

FILLED_POSTS = "04"
ALL_WORKPLACES = "000000"
MAIN_SECTORS = ("100000", "200000", "300000", "400000")

# Measures that count people or jobs and are therefore additive across areas and sectors.
COUNT_MEASURES = {
    HOUSEHOLDS: ("01", "02", "04"),
    WORKPLACES: (FILLED_POSTS,),
    VACANCIES: ("01",),
}
SECTOR_COUNTS = {WORKPLACES: (FILLED_POSTS,), VACANCIES: ("01",)}
EMPLOYMENT_MEASURES = {HOUSEHOLDS: ("02",), WORKPLACES: (FILLED_POSTS,)}

# Maps each column of the area panel to its (prefix, sector, measure).
PANEL_COLUMNS = {
    "workforce": (HOUSEHOLDS, "none", "01"),
    "in_work": (HOUSEHOLDS, "none", "02"),
    "seeking_work": (HOUSEHOLDS, "none", "04"),
    "filled_posts": (WORKPLACES, ALL_WORKPLACES, FILLED_POSTS),
    "weekly_pay": (WORKPLACES, ALL_WORKPLACES, "12"),
    "open_posts": (VACANCIES, "000", "01"),
}
