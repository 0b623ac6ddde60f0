"""Study configuration: providers, selected parameters, quality policy, area and period."""

from datetime import date, datetime

# Provider tags, as they appear in the `coalition` column.
WQP = "WQP"
CHESAPEAKE = "eyesonthebay"
BUZZARDS = "buzzards"
RIDOH = "ridoh"
NWIS = "NWIS"
MANUAL_SOURCE = "manual"

# Providers in the combined table. If several share a station ID, the first supplies its metadata.
PROVIDERS = (WQP, CHESAPEAKE, BUZZARDS, RIDOH)

# Mappings from provider-specific names to canonical measures.
WQP_MEASURES = {
    "Temperature, water": "TEMP",
    "Dissolved oxygen (DO)": "DO",
    "pH": "PH",
    "Salinity": "SAL",
}
CHESAPEAKE_MEASURES = {"WTEMP": "TEMP", "DO": "DO", "PH": "PH", "SALINITY": "SAL"}
RIDOH_MEASURES = {"00011": "TEMP", "00300": "DO", "00400": "PH", "00480": "SAL"}
NWIS_MEASURES = {"00010": "TEMP", "00300": "DO", "00400": "PH"}

# Portal characteristics that count as a visit. Plain "Oxygen" is included but maps to no measure.
WQP_CHARACTERISTICS = (*WQP_MEASURES, "Oxygen")
# Portal results selected by parameter code are classified by their name up to the first comma.
WQP_KINDS = {"Temperature": "TEMP", "Oxygen": "DO", "pH": "PH"}
# Units are never converted, so results in these units are dropped.
REJECTED_UNITS = ("ppth", "deg F", "%", "ppm")

EXCLUDE = "exclude"
INCLUDE = "include"

# Quality codes for volunteer samples: (code, curation action, description).
QC_CODES = (
    (1, INCLUDE, "converted from Fahrenheit"),
    (2, EXCLUDE, "accuracy still to be checked"),
    (3, INCLUDE, "checked, then confirmed or corrected"),
    (4, EXCLUDE, "unusual value"),
    (6, EXCLUDE, "stand-in value"),
    (7, EXCLUDE, "under the detection limit"),
    (8, EXCLUDE, "sample possibly spoiled in the field"),
    (9, EXCLUDE, "rejected"),
    (10, INCLUDE, "salinity taken from the laboratory"),
    (11, INCLUDE, "salinity with an old correction undone"),
    (12, INCLUDE, "oxygen sampled late in the day"),
)
EXCLUDED_QC_CODES = tuple(code for code, action, _ in QC_CODES if action == EXCLUDE)

# Qualifiers for Rhode Island results: (code, curation action, description).
QUALIFIERS = (
    ("N", EXCLUDE, "no result; the comment says why"),
    ("U", EXCLUDE, "not detected"),
    ("I", EXCLUDE, "detected, but too little to quantify"),
    ("V", EXCLUDE, "also found in the blank"),
    ("Z", INCLUDE, "off the scale; the true value is higher"),
)
EXCLUDED_QUALIFIERS = tuple(code for code, action, _ in QUALIFIERS if action == EXCLUDE)

# Parameter codes: 00003 sampling depth, 00010 temperature, 00300 oxygen, 00400 pH,
# 00480 and 90860 salinity.
GAUGE_PARAMETERS = ("00010", "00300", "00400", "00480")
DOWNLOAD_PARAMETERS = ("00003", "00010", "00300", "00400", "00480")
DICTIONARY_PARAMETERS = ("00003", "00010", "00300", "00400", "00480", "90860")
OXYGEN_PARAMETER = "00300"

# Statistic codes for daily gauge values: maximum, minimum, mean.
DAILY_STATISTICS = ("00001", "00002", "00003")
DAILY_MEAN = "00003"
# The gauge catalogue's data type for daily values.
DAILY_SERVICE = "dv"

# The study watersheds, as eight-digit hydrologic unit codes.
WATERSHEDS = (
    "01080205",
    "01090002",
    "01090004",
    "01100003",
    "01100004",
    "01100005",
    "01100006",
    "02030101",
    "02030102",
    "02030203",
    "02040202",
    "02040204",
    "02040205",
    "02040206",
    "02040207",
    "02060001",
    "02060002",
    "02060003",
    "02060004",
    "02060005",
    "02060006",
    "02070010",
    "02070011",
    "02080101",
    "02080102",
    "02080104",
    "02080107",
    "02080108",
    "02080110",
    "02080111",
    "02080206",
)

# The portal's codes for Rhode Island, Massachusetts, Connecticut, New Jersey, Delaware, Maryland.
PORTAL_STATES = ("US:44", "US:25", "US:09", "US:34", "US:10", "US:24")

# A discharge permit is selected if it is in one of these states and its name contains the phrase.
FACILITY_STATES = ("MA", "RI", "CT", "NY", "NJ", "MD", "DE", "VA", "PA")
FACILITY_PHRASE = "WASTEWATER TREATMENT FACILITY"

# Period bounds are inclusive.
GAUGE_PERIOD = (date(1992, 1, 1), date(2020, 1, 1))
GAUGE_ACTIVE_SINCE = date(2019, 1, 1)
PLOT_PERIOD = (datetime(1992, 1, 2), datetime(2020, 1, 2))

# Stress thresholds: dissolved oxygen in mg/L, and pH.
LOW_OXYGEN = 5.0
LOW_PH = 7.5

# Models are trained on rows before this date and evaluated on the rest.
HOLDOUT_START = date(2012, 1, 1)
