"""Generate small input tables covering the edge cases that the jobs must handle.

All places and values are synthetic, and some payloads are deliberately malformed.
"""

import csv
import io
import json
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta

STATES = [
    ("AA", "00001", "00001000000", "Ardenia", 1000001, 1000039),
    ("AAB", "00002", "00002000000", 'Brill, "the Old"', 1000021, 2999999),
    ("CC", "00003", "00003000000", "Corvia", 3000009, 3000001),
    ("DD", "00004", "00004000000", "Dunmark", -(2**63), 2**63 - 1),
]
COUNTY_NAMES = [
    *(
        "Alder",
        "Birch",
        "O'Hazel",
        "St. Elm",
        "Pe\u00f1asco",
        "Pen\u0303asco",
        "Alder",
        "Larch",
    ),
    *("Oak County Line", "Yew", "Yews", "Rowan", "Maple", "Ash", "Aspen", "Žalia 😀"),
]
COUNTIES = [
    *((f"00001{2 * i + 1:06d}", name, "AA") for i, name in enumerate(COUNTY_NAMES)),
    *(
        (f"00002{2 * i + 1:06d}", name, "AAB")
        for i, name in enumerate(COUNTY_NAMES[:5])
    ),
    ("00003X00001", "Birch", "CC"),
    ("00003000000", "Capital", "CC"),
    ("00009000001", "Stray", "ZZ"),
    ("00009000003", "Waif", "ZZ"),
]
COUNTY_WITHOUT_DATA = ("00001000099", "Hollow", "AA")
ABBREVIATIONS = {
    (state, name): name[:3].upper()
    for _, name, state in COUNTIES
    if name not in ("Ash", "Waif")
}
AREAS = sorted(
    {*(c[0] for c in COUNTIES), *(s[2] for s in STATES[:3]), "00001999999", "C00002"}
)
INDUSTRIES = [
    (0, "10"),
    (3, "10"),
    (5, "10"),
    (5, "23"),
    (5, "31-33"),
    (5, "62"),
    (5, "9"),
]
MALFORMED_PERIODS = ["2020Q1", "02020", "2020 "]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        tables = {
            "states": list(STATES),
            "counties": [*COUNTIES, COUNTY_WITHOUT_DATA],
            "county_abbreviations": [
                (*key, abbrev) for key, abbrev in ABBREVIATIONS.items()
            ]
            * 2,
            "district_members": list(self.district_members()),
            "series_observations": list(self.observations()),
            "area_employment": list(self.employment()),
            "survey_estimates": list(self.schooling()),
            "regional_accounts": list(self.regional()),
            "national_accounts": list(self.national()),
            "source_catalog": list(self.catalog()),
            "saved_responses": [(i, *row) for i, row in enumerate(self.responses())],
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def value(self, base_value: int, p_null: float = 0.03) -> int | None:
        if self.chance(p_null):
            return None
        factor = self.random.choices([1, 0, -1, 10], [96, 2, 1, 1])[0]
        return factor * base_value * self.random.randint(16, 24) // 20

    def fetches(
        self, base_value: int, p_null: float = 0.03
    ) -> Iterator[tuple[int | None, datetime]]:
        """Yield zero or more fetches that may revise, null out, restore or duplicate a value."""
        fetched_at = datetime(self.random.choice([2024, 2026]), 12, 31, 21)
        values = [self.value(base_value, p_null), self.value(base_value, p_null)]
        for _ in range(self.random.choices([0, 1, 2, 7], [3, 77, 15, 5])[0]):
            fetched_at += timedelta(hours=self.random.choice([1, 1, 2, 30]))
            yield from [(self.random.choice(values), fetched_at)] * (
                2 if self.chance(0.1) else 1
            )

    def years(self, first_year: int, last_year: int) -> list[int]:
        return [
            year for year in range(first_year, last_year + 1) if not self.chance(0.07)
        ]

    def district_members(self) -> Iterator[tuple]:
        entries = [
            (state, name, f"Vale {i // 2 % 6}")
            for i, (_, name, state) in enumerate(COUNTIES)
            if i % 9 != 7
        ]
        misspelt = [
            "larch",
            " Larch ",
            "Lrach",
            "Penasco",
            "Yewz",
            "Y",
            "",
            "Zalia 😀",
            "Gone",
        ]
        entries += [
            ("AA", name, "Fell") for name in ["Birch", "Hollow", "Hollow", *misspelt]
        ]
        entries += [("QQ", "Alder", "Fell"), ("AAB", "Maple", "Vale 0")]
        return ((10 * i, *entry) for i, entry in enumerate(entries))

    def series(self) -> dict[str, tuple[str | None, int]]:
        """Return the frequency and base value for each series ID."""
        series = {"UNRATE": ("m", 50), "POPTHM": ("m", 300_000), "AAUR": ("m", 40)}
        series |= {"MEHOINUSA646N": ("a", 60_000), "PPAAUS00000A156NCEN": ("a", 120)}
        series |= {"AAQGSP": ("q", 900), "UNLISTED": (None, 20)}
        for fips, name, state in [*COUNTIES, ("00001999999", "", "AA")]:
            series[f"MHI{state}{fips}A052NCEN"] = ("a", 50_010)
            series[f"LAUCN{fips}0000000004A"] = ("a", 400)
            series[f"LAUCN{fips}0000000006A"] = ("a", 8_000)
            series[f"PEAA{state}{fips}A647NCEN"] = ("a", 2_000)
            series[f"{state}{ABBREVIATIONS.get((state, name))}POP"] = ("a", 24_010)
        for state, code, fips, *_ in STATES[:3]:
            series[f"MEHOINUS{state}A646N"] = ("a", 55_000)
            series[f"LAUST{code}0000000000003A"] = ("a", 60)
            series[f"PPAA{state}{fips}A156NCEN"] = ("a", 140)
            series[f"GCT1501{state}"] = ("a", 80)
            series[f"{state}POP"] = ("a", 900_000)
        return series

    def days(self, frequency: str | None) -> list[date]:
        months = {"m": range(1, 13), "q": (1, 4, 7, 10)}.get(frequency, (1,))
        dates = [
            date(year, month, 1) for year in self.years(1998, 2025) for month in months
        ]
        return dates + [date(2019, 7, 15)] * self.chance(0.1)

    def observations(self) -> Iterator[tuple]:
        for series_id, (frequency, base_value) in self.series().items():
            divisor = 2000 if series_id.endswith("POP") else 1
            for obs_date in self.days(frequency):
                for value, fetched_at in self.fetches(base_value):
                    yield series_id, obs_date, (
                        None if value is None else value / divisor
                    ), fetched_at

    def employment(self) -> Iterator[tuple]:
        for area in [*AREAS, "US000", "1000003", "+1000005", "0" * 12 + "1000007"]:
            for own_code, industry in INDUSTRIES:
                base_value, p_null = (5_000, 0.06) if industry == "10" else (1_000, 0.3)
                base_value *= 15 if area == STATES[0][2] else 1
                for year in self.years(2013, 2024):
                    for level, fetched_at in self.fetches(base_value, p_null):
                        establishments = [None, 0, 3, 17][
                            (year + fetched_at.hour + len(industry)) % 4
                        ]
                        yield area, own_code, industry, year, None, establishments, level, 700, fetched_at

    def schooling(self) -> Iterator[tuple]:
        names_by_fips = {fips: name for fips, name, _ in COUNTIES}
        for area in [*AREAS, "1"]:
            name = names_by_fips.get(area, "Nowhere")
            name_variants = [
                f"{name} County, Ardenia",
                f"{name} Parish,,x",
                name,
                "",
                ",",
                None,
            ]
            for year in [*map(str, self.years(2014, 2024)), *MALFORMED_PERIODS[:2]]:
                for number in [2] if self.chance(0.05) else range(1, 14):
                    for estimate, fetched_at in self.fetches(
                        4_000 if number in (1, 6) else 800, 0.01
                    ):
                        area_name = name_variants[fetched_at.hour % 6]
                        moe = [None, 9, 400][(number + fetched_at.day) % 3]
                        yield area, area_name, year, f"S1501_C01_{number:03d}", estimate, moe, fetched_at

    def regional(self) -> Iterator[tuple]:
        names = [
            "Alder",
            ' Elm, "AA" ',
            "",
            None,
            "a\\b\r\nc\nd",
            "Žalia",
            "Ａ",
            "😀",
            "#1",
        ]
        for area in AREAS:
            for line in ("CAGDP2-1", "CAGDP2-12"):
                for i, period in enumerate(
                    [*map(str, self.years(2015, 2024)), *MALFORMED_PERIODS]
                ):
                    for value, fetched_at in self.fetches(900_000):
                        name = names[(i + fetched_at.hour) % len(names)]
                        unit_mult = [3, 6, None][i % 3]
                        yield area, name, line, period, names[
                            fetched_at.hour % 4
                        ], unit_mult, value, fetched_at

    def national(self) -> Iterator[tuple]:
        for table, line in [("T10105", "1"), ("T10105", "01"), ("T10106", "1")]:
            for period in [*map(str, self.years(2015, 2024)), *MALFORMED_PERIODS]:
                for value, fetched_at in self.fetches(20_000_000):
                    yield table, line, period, "Current dollars", 6, value, fetched_at

    def catalog(self) -> Iterator[tuple]:
        labels = ["Real GDP", "rgdps", "G D P", None, "", "a!!!b!!!!c !!"]
        labels.append("!!".join("abcdefghijkl"))
        for series_id, (frequency, _) in self.series().items():
            if frequency and not self.chance(0.05):
                yield series_id, "series", self.random.choice(labels), frequency
        for i, label in enumerate(labels):
            yield f"{'s' if i == 2 else 'S'}1501_C01_{i:03d}", "survey", label, None

    def text(self, base_value: int, template: str = "{}") -> str | None:
        if self.chance(0.03):
            return self.random.choice(
                [None, "", " ", ".", "(D)", "n/a", "NaN", "7d", "1e999"]
            )
        return template.format(self.value(base_value, p_null=0))

    def responses(self) -> Iterator[tuple]:
        """Yield up to two successful responses per request, mixed with failed attempts.

        Responses to the same request may share a timestamp.
        """
        for path, make_payload in self.requests():
            feed = path.split("/")[0]
            for _ in range(self.random.choices([0, 1, 2], [4, 70, 26])[0]):
                yield feed, path, self.moment(), 200, make_payload()
            while self.chance(0.4):
                valid = make_payload()
                malformed = [
                    None,
                    "",
                    " \r\n",
                    valid[: len(valid) // 2],
                    valid[:-1],
                    f"{valid} x",
                    "null",
                ]
                malformed += [
                    '{"error_message":"No such item."}',
                    "{'observations':[]}",
                    "[1]",
                ]
                status = self.random.choice([200, 200, 200, 503, None])
                yield feed, path, self.moment(), status, self.random.choice(
                    [valid, *malformed]
                )

    def moment(self) -> datetime:
        return datetime(self.random.choice([2023, 2024, 2028]), 12, 31, 22)

    def requests(self) -> Iterator[tuple]:
        for series_id, spec in self.series().items():
            yield f"series/series_id={series_id}", lambda s=spec: self.series_json(*s)
        yield "series/old_series_id=X", lambda: self.series_json("a", 5)
        yield "weather/state=AA", lambda: "sunny"
        for year in range(2014, 2025):
            path = f"employment/year={year}/qtr=a/industry=10/state=AA"
            yield path, lambda y=year: self.employment_csv(y)
            yield f"survey/year={year}/state=AA", lambda: self.schooling_json(
                national=False
            )
            yield f"survey/year={year}/state=US", lambda: self.schooling_json(
                national=True
            )
        yield "survey/state=US", lambda: self.schooling_json(national=True)
        for state in ("AA", "AAB", "CC", "ZZ") * 2:
            yield f"regional/table=CAGDP2/state={state}", self.regional_json
            yield f"national/table=T1010{len(state)}", self.national_json
            yield f"county_list/state={state}", lambda s=state: self.county_list(s)
            yield f"abbreviations/state={state}", lambda s=state: self.abbreviation_table(
                s
            )
        yield "abbreviations", lambda: self.abbreviation_table("AA")

    def series_json(self, frequency: str | None, base_value: int) -> str:
        dates = [
            *map(str, self.days(frequency)),
            "2020-01-01",
            "2021-02-30",
            "2021-1-1",
            None,
        ]
        records = [
            {"date": obs_date, "value": self.text(base_value), "note": [1]}
            for obs_date in dates
        ]
        return json.dumps(
            {"observations": records + [7, None, {}] * self.chance(0.2), "n": 1}
        )

    def schooling_json(self, national: bool) -> str:
        codes = [f"S1501_C01_{n:03d}{suffix}" for n in range(1, 14) for suffix in "EM"]
        header = ["NAME", *self.random.sample(codes, len(codes) - self.chance(0.2))]
        geo_keys = [["1"]] if national else [[area[:5], area[5:]] for area in AREAS]
        rows = [
            ["Elm", *(self.text(900) for _ in header[1:]), *geo_key]
            for geo_key in geo_keys
        ]
        return json.dumps(
            [header + (["us"] if national else ["state", "county"]), *rows, ["cut"]]
        )

    def regional_json(self) -> str:
        records = [
            {
                "Code": line,
                "GeoFips": area,
                "TimePeriod": period,
                "UNIT_MULT": self.text(3),
            }
            for area in [*self.random.sample(AREAS, 12), None]
            for line in ("CAGDP2-1", "CAGDP2-2")
            for period in [*map(str, self.years(2016, 2024)), "2020", "2020Q1"]
        ]
        return self.accounts_json(records)

    def national_json(self) -> str:
        periods = [*map(str, self.years(2016, 2024)), *MALFORMED_PERIODS, None]
        keys = [(line, period) for line in ("1", "2", None) for period in periods]
        return self.accounts_json(
            [{"TableName": "T10105", "LineNumber": n, "TimePeriod": p} for n, p in keys]
        )

    def accounts_json(self, records: list[dict]) -> str:
        data = [
            {**record, "DataValue": self.text(4_000_000, "{:,}")} for record in records
        ]
        return json.dumps(
            {"BEAAPI": {"Results": {"Data": data + ["note"] * self.chance(0.3)}}}
        )

    def employment_csv(self, year: int) -> str:
        columns = [
            "own_code",
            "industry_code",
            "year",
            "title",
            "annual_avg_emplvl",
            "area_fips",
        ]
        columns += ["annual_avg_estabs"] * self.chance(0.7)
        self.random.shuffle(columns)
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            columns,
            extrasaction="ignore",
            lineterminator=self.random.choice(["\n", "\r\n"]),
            quoting=self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writeheader()
        for area in [*AREAS, "US000", "00007000001", " "]:
            for own_code, industry in INDUSTRIES[:4]:
                key = {
                    "area_fips": area,
                    "own_code": own_code,
                    "industry_code": industry,
                    "year": year,
                }
                measures = {
                    "annual_avg_estabs": self.text(40),
                    "annual_avg_emplvl": self.text(5_000),
                }
                writer.writerow(
                    {**key, **measures, "title": 'Place "not, known", Ardenia'}
                )
        return f'{buffer.getvalue()}\n"End of file",9\n'

    def county_list(self, state: str) -> str:
        cell_formats = ["{}", "{}", " {}  ", '"{}"', ' "{}" ']
        rows = [
            ("FIPS", "Name", "State"),
            *(county for county in COUNTIES if county[2] == state),
        ]
        rows += [(rows[1][0], "Aa", state), ("7", "", state)]
        rows += [("see note",), ("a", "b", "c", "d"), ()]
        lines = [
            "\t".join(self.random.choice(cell_formats).format(cell) for cell in row)
            for row in rows
        ]
        return self.random.choice(["\n", "\r\n"]).join(lines)

    def abbreviation_table(self, state: str) -> str:
        line_formats = ['"{}" {}', '"{}"\t{}  ', " {} \t {}"]
        entries = [
            (name, abbrev) for (s, name), abbrev in ABBREVIATIONS.items() if s == state
        ]
        lines = [self.random.choice(line_formats).format(*entry) for entry in entries]
        return "\r\n".join(
            ["Name Abbreviations", *lines, " ", "lone", '"Name"\tAbbreviations', ""]
        )
