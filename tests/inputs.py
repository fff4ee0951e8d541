"""Input tables for the tests. All data is synthetic, including the deliberately corrupted CSV text."""

import csv
import io
import itertools
import math
import random
import uuid
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seamline import vocabulary as V
from seamline.sources.layouts import LAYOUTS, Layout
from seamline.sources.tables import SCHEMAS

Rows = list[dict]

JANUARY = datetime(2025, 1, 15, tzinfo=timezone.utc)
PRICE = "Modeled Vehicle Price (2022$)"
ECONOMY = "Fuel Economy (mi/gge)"
PETROL_CAR = "Gasoline ICE Vehicle (spark ignition with turbo)"
BATTERY_CAR = "Battery Electric Vehicle (300-mile range)"
HYBRID_CAR = "Gasoline Power Split Hybrid Electric Vehicle"
EDGE_CASE_NUMBERS = [None, None, math.nan, 0.0, -1.0, math.inf, -math.inf]


def make_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def write_tables(base_dir: Path, tables: dict[str, Rows]) -> str:
    """Append one Parquet file to each table's directory. Columns missing from a row are written as null."""
    for name, rows in tables.items():
        table_dir = base_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(base_dir)


def run(run_id: int, **overrides) -> dict:
    vehicle = {
        "region": "North",
        "year": 2023,
        "vehicle_class": "Compact",
        "powertrain": "Petrol",
    }
    results = {"progress": "Low", "performance": "Base", "msrp": 30000.0, "mpgge": 30.0}
    return {
        "run_id": run_id,
        **vehicle,
        **results,
        "run_at": JANUARY,
        "received_at": JANUARY,
    } | overrides


def make_outlook_row(**overrides) -> dict:
    vehicle = {
        "region": "North",
        "vehicle_weight_category": "Light Duty",
        "vehicle_class": "Compact",
    }
    point = {
        "vehicle_detail": PETROL_CAR,
        "scenario": "Mid",
        "year": 2023,
        "metric": PRICE,
        "value": 30000.0,
    }
    return {**vehicle, **point, "received_at": JANUARY} | overrides


def assumption(**overrides) -> dict:
    labels = [
        "North",
        "Passenger",
        "LDV_4W",
        "Compact Car",
        "Liquids",
        "Liquids",
        V.PURCHASE_COST,
        "2005$/veh",
    ]
    return (
        dict(zip(V.ASSUMPTION_LABELS, labels))
        | dict.fromkeys(V.YEAR_COLUMNS.values(), 1.0)
        | overrides
    )


def make_control_row(row_id: int, **overrides) -> dict:
    labels = ["North", "Steady", V.SUPPLY_SECTOR, "Cars", "Liquids", "weight", "0.50"]
    return {"row_id": row_id, **dict(zip(V.CONTROL_LABELS, labels))} | overrides


def make_class_revision_row(
    size_class: str | None, revised_size_class: str | None, **overrides
) -> dict:
    source = {"region": "North", "mode": "LDV_4W", "size_class": size_class}
    return {
        **source,
        "rev_mode": "LDV_4W",
        "rev_size_class": revised_size_class,
    } | overrides


def make_csv_file_row(file_id: int, kind: str, content: str, **overrides) -> dict:
    metadata = {
        "file_id": file_id,
        "region": "North",
        "kind": kind,
        "file_name": f"{kind}.csv",
    }
    return {**metadata, "received_at": JANUARY, "content": content} | overrides


def as_csv(layout: Layout, rows: Rows, line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(field.header for field in layout.fields)
    writer.writerows([row.get(field.name) for field in layout.fields] for row in rows)
    return buffer.getvalue()


def make_valid_tables() -> dict[str, Rows]:
    """Build valid tables for one region and one petrol car whose 2023 outlook price is 1.2x the simulated price."""
    simulated_prices = {2015: 80.0, 2020: 90.0, 2023: 100.0, 2025: 105.0, 2030: 110.0}
    cases = itertools.product(
        {"Low": 1.0, "High": 0.9}.items(), simulated_prices.items()
    )
    runs = [
        run(run_id, progress=progress, year=year, msrp=price * scale * 138.444 / 91.988)
        for run_id, ((progress, scale), (year, price)) in enumerate(cases)
    ]
    outlook_rows = [
        make_outlook_row(
            scenario=scenario, year=year, metric=metric, value=value * scale
        )
        for scenario, scale in {
            "Mid": 1.0,
            "Advanced": 0.8,
            "Conservative": 1.0,
        }.items()
        for year, price in {2023: 120.0, 2025: 118.0}.items()
        for metric, value in {PRICE: price * 133.636 / 91.988, ECONOMY: 30.0}.items()
    ]
    return {
        "sim_runs": runs,
        "outlook": outlook_rows,
        "assumptions": [assumption(row_id=1), assumption(row_id=2, mode="Coach")],
        "scenario_controls": [
            make_control_row(
                2, variable="curve", value="slow, then fast", rule_number=1
            ),
            make_control_row(1),
        ],
        "size_class_map": [make_class_revision_row("Compact Car", "Cars")],
        "powertrain_map": [
            {"vehicle_class": "LDV", "vehicle_detail": "Petrol", "bridge_tech": "burn"}
        ],
        "passenger_map": [
            {"bridge_tech": "burn", "bridge_class": "Compact", "technology": "Liquids"}
        ],
    }


@cache
def awkward_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate all tables with frequent nulls, NaNs, zeros, infinities, duplicates, ties and names needing quotes."""
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    regions = ["North", "#9 South", 'East, "Upper"', "Øst 北", "NA", "", "two\nlines"]
    powertrains = [
        "Petrol",
        "Battery",
        "SplitHEV",
        "Twin",
        "Orphan",
        "EREVPHEV 40",
        "petrol ",
        "Bätery",
        None,
    ]

    def sometimes(self, default, *edge_cases, rate: float = 0.06):
        return self.choice(edge_cases) if self.random() < rate else default

    def number(self, low: float, high: float, rate: float = 0.06) -> float | None:
        return self.sometimes(
            round(self.uniform(low, high), 2), *EDGE_CASE_NUMBERS, rate=rate
        )

    def instant(self) -> datetime:
        return JANUARY + timedelta(
            hours=self.randrange(3000), microseconds=self.randrange(10**6)
        )

    def some_of(self, items: list, rate: float) -> list:
        return [item for item in items if self.random() < rate]

    def with_copies(self, rows: Rows) -> Rows:
        rows = rows + self.some_of(rows, 0.05)
        return self.sample(rows, len(rows))

    def tables(self) -> dict[str, Rows]:
        tables = self.mappings() | {
            "sim_runs": self.with_copies(self.runs()),
            "outlook": self.with_copies(self.figures()),
            "assumptions": [
                self.assumption(V.YEAR_COLUMNS) | {"row_id": row_id}
                for row_id in range(300)
            ],
            "assumption_revisions": self.with_copies(
                [self.revision(revision_id) for revision_id in range(200)]
            ),
            "scenario_controls": self.controls(),
            "size_class_map": self.with_copies(self.class_revisions()),
        }
        return tables | {"csv_files": self.deliveries(tables)}

    def runs(self) -> Rows:
        rows = []
        vehicles = itertools.product(
            self.regions,
            ["Compact", "Pickup", "Small SUV", "Van", None],
            self.powertrains,
        )
        for (region, vehicle_class, powertrain), progress in itertools.product(
            vehicles, ["Low", "High"]
        ):
            years = self.some_of(
                [2003, 2010, 2018, 2023, 2025, 2027, 2040],
                self.choice([0, 0, 0.2, 0.9]),
            )
            for year in years:
                labels = {
                    "region": region,
                    "vehicle_class": vehicle_class,
                    "powertrain": powertrain,
                }
                labels |= {
                    "year": self.sometimes(year, None),
                    "progress": self.sometimes(progress, None, "low"),
                }
                metrics = {
                    "msrp": self.sometimes(self.number(2e4, 4e4), 31.0, 3e6),
                    "mpgge": self.number(20, 50),
                }
                metrics |= {
                    "wh_per_mile": self.number(200, 400),
                    "curb_weight_kg": self.number(1000, 2500),
                }
                run_at = self.instant()
                delay = timedelta(
                    hours=self.choice(
                        [-0.5001, 1, 24, 24.001, 900 if region < "O" else 2]
                    )
                )
                timestamps = {"run_at": run_at, "received_at": run_at + delay}
                rows.append(
                    run(
                        len(rows),
                        **labels,
                        **metrics,
                        **timestamps,
                        performance=self.sometimes("Base", "Premium", None),
                    )
                )
        return rows

    def figures(self) -> Rows:
        cars = itertools.product(
            ["Light Duty"],
            ["Compact", "Pickup", "Small SUV", None],
            [PETROL_CAR, BATTERY_CAR, HYBRID_CAR],
        )
        trucks = itertools.product(
            ["Heavy Haul"], ["Lorry"], ["Battery lorry", "Oil lorry", "Oil lory", None]
        )
        rows = []
        series_keys = itertools.product(
            self.regions, [*cars, *trucks], V.SCENARIO_COLUMNS, [PRICE, ECONOMY]
        )
        for (
            region,
            (weight_category, vehicle_class, detail),
            scenario,
            metric,
        ) in series_keys:
            labels = {
                "region": region,
                "vehicle_weight_category": weight_category,
                "vehicle_class": vehicle_class,
            }
            for year in self.some_of(
                [2020, 2023, 2025, 2027, 2030, 2040, 2050],
                self.choice([0, 0.2, 0.9, 1, 1]),
            ):
                point = {
                    "scenario": self.sometimes(scenario, None, "Frozen", rate=0.02),
                    "vehicle_detail": detail,
                }
                point |= {
                    "year": self.sometimes(year, None, 2025, 2105),
                    "metric": self.sometimes(metric, None, rate=0.02),
                }
                value = (
                    self.number(2e4, 4e4) if metric == PRICE else self.number(20, 120)
                )
                rows.append(
                    make_outlook_row(
                        **labels, **point, value=value, received_at=self.instant()
                    )
                )
        return rows

    def assumption(self, year_columns: dict[int, str]) -> dict:
        technology, fuel = self.choice([("Liquids", "Liquids"), ("BEV", "Electricity")])
        variable = self.choice(list(V.UNITS))
        labels = {
            "region": self.choice(self.regions),
            "size_class": self.choice(["Compact Car", V.LIGHT_TRUCK, None]),
        }
        labels |= {
            "technology": technology,
            "fuel": self.sometimes(fuel, None),
            "variable": variable,
        }
        labels["unit"] = self.sometimes(
            V.UNITS[variable],
            "1990$/veh",
            "1975$",
            "1800$/veh",
            "$/vkm",
            None,
            rate=0.3,
        )
        rate = self.choice([0, 0.1, 0.6])
        values = {
            name: self.sometimes(self.number(1, 3, rate), 1e7, 2e23, 1.5e-7, rate=0.02)
            for name in year_columns.values()
        }
        return assumption(**labels) | self.sometimes(
            values, dict.fromkeys(values), dict.fromkeys(values) | {"y2025": 2.0}
        )

    def revision(self, revision_id: int) -> dict:
        issued_at = JANUARY + timedelta(days=self.randrange(3))
        return self.assumption(V.REVISED_YEAR_COLUMNS) | {
            "revision_id": revision_id,
            "issued_at": issued_at,
        }

    def controls(self) -> Rows:
        rows = []
        for region, technology, rule_number in itertools.product(
            self.regions, ["BEV", "Liquids", None], [1, 2, 3]
        ):
            rule = {
                "start_year": self.choice(["2025", "2030"]),
                "end_year": self.choice(["2020", "2030", "2040"]),
            }
            rule |= {"end_weight": "0.50", "curve": ' "s", flat'}
            for variable, value in self.some_of(list(rule.items()) * 2, 0.8):
                raw_value = self.sometimes(
                    value, None, "", "open", "2040\n", "1e-3", "٢٠٤٠", "a\r\nb"
                )
                rows.append(
                    make_control_row(
                        0,
                        region=region,
                        technology=technology,
                        variable=variable,
                        value=raw_value,
                        rule_number=rule_number,
                    )
                )
            adjustment = {
                "scenario": "HiTech",
                "variable": "input.cost",
                "value": self.choice(["2025", "2025.0"]),
            }
            rows.append(
                make_control_row(
                    0,
                    region=region,
                    technology=technology,
                    **adjustment,
                    adj_factor=self.number(0, 2, 0.3),
                )
            )
        return [
            row | {"row_id": row_id}
            for row_id, row in enumerate(self.sample(rows, len(rows)))
        ]

    def class_revisions(self) -> Rows:
        rows = []
        legacy_classes = [f"Old {i}" for i in range(8)]
        for region in self.regions:
            for size_class in self.some_of(
                ["Compact Car", V.LARGE_CAR, V.LIGHT_TRUCK, None], 0.9
            ):
                rows.append(
                    make_class_revision_row(
                        size_class,
                        self.sometimes("Cars", None, "Vans", rate=0.3),
                        region=region,
                    )
                )
            for name in legacy_classes + legacy_classes[:1]:
                rows.append(
                    make_class_revision_row(
                        name,
                        self.choice([*legacy_classes, "Compact Car", None]),
                        region=region,
                    )
                )
        return rows

    def mappings(self) -> dict[str, Rows]:
        powertrains = [
            ("LDV", "Petrol", PETROL_CAR, "burn"),
            ("LDV", "Petrol", PETROL_CAR, "burn"),
            ("LDV", "Battery", BATTERY_CAR, "cell"),
            ("LDV", "SplitHEV", HYBRID_CAR, "burn"),
            ("LDV", "Twin", None, "twin"),
            ("LDV", "Orphan", None, "unheard of"),
            ("LDV", "EREVPHEV 40", None, "cell"),
            ("LDV", "Steam", None, "not_selected"),
            ("LDV", None, None, "cell"),
            ("MHDV", "Conv CI", "Oil lorry", "oil"),
            ("MHDV", "Battery Haul", "Battery lorry", "BEV"),
            ("MHDV", "Nameless", None, "oil"),
            ("MHDV", "Wire", "Oil lorry", None),
        ]
        passenger_techs = [
            ("burn", "Liquids"),
            ("cell", "BEV"),
            ("twin", "Liquids"),
            ("twin", "Propane"),
            ("twin", None),
            (None, "NG"),
        ]
        freight_techs = [
            ("BEV_day", "BEV"),
            ("swap_BEV", "BEV"),
            ("bev", "Pedal"),
            ("oil", "Liquids"),
            ("oil", "Hybrid Liquids"),
        ]
        model_labels = dict.fromkeys(
            ["supplysector", "model_subsector", "model_technology", "energy_input"],
            "name",
        )
        bev_labels = {"technology": "BEV", "fuel": "Electricity"}
        return {
            "powertrain_map": [
                dict(zip(SCHEMAS["powertrain_map"].names, row)) for row in powertrains
            ],
            "passenger_map": [
                {
                    "bridge_tech": bridge_tech,
                    "bridge_class": bridge_class,
                    "technology": technology,
                    "sector": "Passenger",
                }
                for (bridge_tech, technology), bridge_class in itertools.product(
                    passenger_techs, ["Compact", "SUV", "Bus"]
                )
            ],
            "freight_map": [
                {"bridge_tech": bridge_tech, "technology": technology}
                for bridge_tech, technology in freight_techs
            ],
            "technology_map": [
                assumption(**model_labels | overrides)
                for overrides in (
                    {},
                    {"size_class": None},
                    bev_labels,
                    bev_labels,
                    {"size_class": V.LIGHT_TRUCK, "energy_input": None},
                )
            ],
            "price_index": [
                {"year": 1975, "deflator": 0.0},
                *(
                    {"year": year, "deflator": 2.0 * (year - 1960)}
                    for year in range(1990, 2025)
                ),
            ],
        }

    def deliveries(self, tables: dict[str, Rows]) -> Rows:
        source_tables = {
            "simulation": "sim_runs",
            "outlook": "outlook",
            "assumptions": "assumptions",
            "controls": "scenario_controls",
        }
        files = [
            make_csv_file_row(0, "minutes", "a,A\n1,x\n"),
            make_csv_file_row(1, "outlook", ""),
            make_csv_file_row(2, "controls", "# Title: only\n"),
        ]
        for region, (kind, table_name), _ in itertools.product(
            self.regions, source_tables.items(), range(2)
        ):
            content = self.corrupted_csv(
                LAYOUTS[kind],
                [row for row in tables[table_name] if row["region"] == region],
            )
            received_at = JANUARY + timedelta(days=self.randrange(2))
            files.append(
                make_csv_file_row(
                    len(files), kind, content, region=region, received_at=received_at
                )
            )
        return files

    def corrupted_csv(self, layout: Layout, rows: Rows) -> str:
        shuffled_layout = Layout(
            layout.kind, self.sample(layout.fields, len(layout.fields))
        )
        header, *records = (
            as_csv(shuffled_layout, rows).replace("inf", "Inf").split("\n")
        )
        declared_types = self.sometimes(layout.letters, "ccn", "", rate=0.1)
        preamble = self.some_of(
            [
                "#Title:a: b ",
                "",
                "# title: no",
                "# Title : late",
                f"#  Column types: {declared_types} ",
                "# ---",
            ],
            0.7,
        )
        header = self.sometimes(
            header, header.upper(), f"{header},{header}", f'{header},"open', rate=0.1
        )
        records = [
            self.sometimes(
                line,
                "",
                f"{line},",
                f"#{line}",
                f'"{line}',
                f'{line}"',
                line.replace(".", ". "),
                line.replace(",,", ',"NA",'),
            )
            for line in records
        ]
        return self.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + self.choice(
            ["\n", "\r\n"]
        ).join([*preamble, header, *records])
