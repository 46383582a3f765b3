"""Study constants, used as default arguments by the operators."""

# Coordinate reference systems, by EPSG code. GDA94 and GDA2020 differ by about 1.8 m.
GDA94 = 4283
GDA2020 = 7844
WGS84 = 4326
MGA_ZONE_56 = 7856

STUDY_STATE = "New South Wales"

# Distances from burnt land, in metres. Bands are cumulative, and band 0 is the footprint itself.
DISTANCE_BANDS_M = (0, 100, 500, 1000)
INTERFACE_M = 100

# Fire history type codes, and the sentinel value for unknown intensity.
WILDFIRE = 1
PRESCRIBED_BURN = 2
FIRE_TYPES = {WILDFIRE: "Wildfire", PRESCRIBED_BURN: "Prescribed Burn"}
UNKNOWN_FIRE_TYPE = "Unknown"
UNKNOWN_INTENSITY = 9999

# The geocode level at which a point is the address itself, not a street or locality centroid.
PRECISE_GEOCODE_LEVEL = 7

# Block land-use categories that classify addresses as homes or farms.
HOME_CATEGORY = "Residential"
FARM_CATEGORY = "Primary Production"

# Map timeline range, period length, and the buffer distance that closes gaps between fires.
FIRST_YEAR = 1902
LAST_YEAR = 2026
PERIOD_YEARS = 5
PERIOD_BUFFER_M = 20

# Census count column for each age group, youngest first.
AGE_COLUMNS = {
    "age_0_4": "age_0_4_yr_p",
    "age_5_14": "age_5_14_yr_p",
    "age_15_19": "age_15_19_yr_p",
    "age_20_24": "age_20_24_yr_p",
    "age_25_34": "age_25_34_yr_p",
    "age_35_44": "age_35_44_yr_p",
    "age_45_54": "age_45_54_yr_p",
    "age_55_64": "age_55_64_yr_p",
    "age_65_74": "age_65_74_yr_p",
    "age_75_84": "age_75_84_yr_p",
    "age_85_plus": "age_85ov_p",
}
AGES = tuple(AGE_COLUMNS)
AGES_UNDER_15 = AGES[:2]
AGES_65_PLUS = AGES[-3:]
