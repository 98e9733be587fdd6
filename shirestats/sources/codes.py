"""Statistical agency codes for the source data behind the indicators."""

# Annual series id templates, by measure. Placeholders are columns of the county and state tables.
COUNTY_SERIES_TEMPLATES = {
    "household_income": "MHI{state_abbr}{fips}A052NCEN",
    "num_unemployed": "LAUCN{fips}0000000004A",
    "clf": "LAUCN{fips}0000000006A",
    "ppl_pov": "PEAA{state_abbr}{fips}A647NCEN",
    "population": "{state_abbr}{abbreviation}POP",
}
STATE_SERIES_TEMPLATES = {
    "household_income": "MEHOINUS{state_abbr}A646N",
    "unemployment_rate": "LAUST{state_code}0000000000003A",
    "poverty_rate": "PPAA{state_abbr}{state_fips}A156NCEN",
    "high_school_rate": "GCT1501{state_abbr}",
    "population": "{state_abbr}POP",
}

# National series ids, by measure, and the measures that are published monthly.
NATIONAL_SERIES_IDS = {
    "household_income": "MEHOINUSA646N",
    "unemployment_rate": "UNRATE",
    "poverty_rate": "PPAAUS00000A156NCEN",
    "population": "POPTHM",
}
MONTHLY_NATIONAL_MEASURES = ("unemployment_rate", "population")

# Number of observations in a complete year, by catalog frequency code.
ANNUAL, QUARTERLY, MONTHLY = "a", "q", "m"
VALUES_PER_YEAR = {ANNUAL: 1, QUARTERLY: 4, MONTHLY: 12}

# Variables of the educational attainment table, by alias. The two "pop" variables count all
# adults; the other eight count those with a high school education or higher.
EDUCATION_VARIABLES = {
    "pop_18_24": "S1501_C01_001",
    "hsg_18_24": "S1501_C01_003",
    "sca_18_24": "S1501_C01_004",
    "ba_18_24": "S1501_C01_005",
    "pop_25_up": "S1501_C01_006",
    "hsg_25_up": "S1501_C01_009",
    "sc_25_up": "S1501_C01_010",
    "asso_25_up": "S1501_C01_011",
    "bach_25_up": "S1501_C01_012",
    "grad_25_up": "S1501_C01_013",
}
EDUCATION_CODE_TEMPLATE = "S1501_C01_{:03d}"
ADULT_VARIABLES = ("pop_18_24", "pop_25_up")
GRADUATE_VARIABLES = tuple(
    alias for alias in EDUCATION_VARIABLES if alias not in ADULT_VARIABLES
)

# Ownership and industry codes in the employment files, and the path of a state's annual file.
ALL_OWNERSHIPS = 0
PUBLIC_OWNERSHIP = 3
PRIVATE_OWNERSHIP = 5
ALL_INDUSTRIES = "10"
ANNUAL_QUARTER_CODE = "a"
EMPLOYMENT_REQUEST_TEMPLATE = (
    "employment/year={data_year}/qtr={quarter}/industry={industry}/state={state_abbr}"
)

# Table and line codes for nominal and real GDP in the economic accounts.
REGIONAL_GDP_LINE = "CAGDP2-1"
NATIONAL_GDP_TABLE = "T10105"
NATIONAL_REAL_GDP_TABLE = "T10106"
NATIONAL_GDP_LINE = "1"

# The nation's name and its area codes in the employment files and the education estimates.
NATION_NAME = "United States"
NATION_AREA = "US000"
NATION_GEOID = "1"
