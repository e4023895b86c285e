"""Named element sets and station-id conventions.

Element codes are the four-character codes of the daily archive.  The sets
below are fixed by the analyses that use them.
"""

# Elements kept by the main curation job (everything analysed except DAPR).
CURATED = (
    "PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "TAVG", "WSFG",
    "WDFG", "WESD", "WESF", "MDPR", "WT03", "WT05", "WT16",
)

# Elements counted per station by the wind study.
WIND_COUNTED = (
    "TMAX", "TMIN", "WSFG", "WDFG", "WDFI", "DATX", "MDTX",
    "DATN", "MDTN", "WT03", "WT10", "WT11", "WT12",
)

# Wind and temperature elements a station's inventory is screened for.
WIND_SCREEN = (
    "AWND", "WSF1", "WSF2", "WSF5", "WSFI", "WSFG",
    "FMTM", "MDWM", "DAWM", "WDMV",
    "AWDR", "WDF1", "WDF2", "WDF5", "WDFG", "WDFI",
    "TMIN", "MDTN", "DATN", "TMAX", "MDTX", "DATX",
    "WT03", "WT10", "WT11", "WT12",
)

# Elements exported as keyed per-element tables.
EXPORTED = ("WSFG", "WT03", "TAVG")

# Temperatures, stored in tenths of a degree C.
TEMPERATURES = ("TMAX", "TMIN", "TAVG")

# Rain study: precipitation, hail and freezing rain markers, temperatures.
RAIN_MONTHLY = ("PRCP", "WT05", "WT16", "TMAX", "TMIN", "TAVG")

# Snow study: snow depth and temperatures.
SNOW_MONTHLY = ("SNWD", "TMAX", "TMIN", "TAVG")

# Wind study: peak gust and temperatures.
WIND_MONTHLY = ("WSFG", "TMAX", "TMIN", "TAVG")

# Main elements of the pre-aggregated marts, in column order.
MART_ELEMENTS = ("TMAX", "TMIN", "TAVG", "PRCP", "SNWD", "WSFG")

# Elements whose long-term trend is reported.
TREND_ELEMENTS = ("TMAX", "TMIN", "TAVG", "PRCP", "SNWD", "WSFG")

# Provinces screened for snow (the ten provinces).
TEN_PROVINCES = ("AB", "BC", "MB", "NB", "NL", "NS", "ON", "PE", "QC", "SK")

# Provinces compared in the snow tradeoff charts.
TRADEOFF_PROVINCES = ("AB", "BC", "NS", "ON", "QC", "SK")

# Daily-summary element columns, in file order.
SUMMARY_ELEMENTS = ("prcp", "snow", "snwd", "dapr", "mdpr", "wesd")

# Country code of the curated archive.
DEFAULT_COUNTRY = "CA"
