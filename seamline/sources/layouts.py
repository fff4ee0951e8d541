"""Expected schemas for each kind of delivered CSV file."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from seamline.vocabulary import ASSUMPTION_LABELS, YEAR_COLUMNS


class Field(NamedTuple):
    """A required column: its output name, type code (``c``, ``n`` or ``i``) and CSV header."""

    name: str
    letter: str
    header: str


@dataclass(frozen=True)
class Layout:
    """The required columns for one ``kind`` of file, matched by header in any order.

    With ``checks_types``, any column types a file declares must match this layout exactly. With
    ``any_case``, a file's headers are lowercased before matching.
    """

    kind: str
    fields: Sequence[Field]
    checks_types: bool = False
    any_case: bool = False

    @property
    def letters(self) -> str:
        return "".join(field.letter for field in self.fields)


def fields_from_headers(type_code: str, *headers: str) -> list[Field]:
    """Build fields of the same type, using each header as the column name."""
    return [Field(header, type_code, header) for header in headers]


# The assumptions file's headers, where they differ from the column names.
ASSUMPTION_HEADERS = {"size_class": "size.class"} | {
    name: str(year) for year, name in YEAR_COLUMNS.items()
}

# Headers as they appear in the simulation export.
SIMULATION = Layout(
    "simulation",
    [
        Field("year", "i", "Model Years: {years}"),
        Field("vehicle_class", "c", "Vehicle Class: {string}"),
        Field("powertrain", "c", "Vehicle Powertrain: {string}"),
        Field("progress", "c", "Technology Progress: {string}"),
        Field("performance", "c", "Vehicle Performance Category: {string}"),
        Field("curb_weight_kg", "n", "Vehicle Curb Weight: {Kg}"),
        Field("msrp", "n", "Vehicle MSRP {2023$}"),
        Field(
            "mpgge",
            "n",
            "Adjusted Fuel Economy, Combined 43/57 - real world, CS, Fuel (Gas.Equivalent): {mile/gallon}",
        ),
        Field(
            "wh_per_mile",
            "n",
            "Adjusted Electricity Consumption, Combined 43/57 - real world, CD (Wh/mi)",
        ),
    ],
)

OUTLOOK = Layout(
    "outlook",
    [
        *fields_from_headers("c", "vehicle_weight_category", "scenario"),
        *fields_from_headers("i", "year"),
        *fields_from_headers("c", "vehicle_class", "vehicle_detail", "metric"),
        *fields_from_headers("n", "value"),
    ],
)

ASSUMPTIONS = Layout(
    "assumptions",
    [
        *(
            Field(name, "c", ASSUMPTION_HEADERS.get(name, name))
            for name in ASSUMPTION_LABELS
        ),
        *(Field(name, "n", ASSUMPTION_HEADERS[name]) for name in YEAR_COLUMNS.values()),
    ],
    checks_types=True,
)

CONTROLS = Layout(
    "controls",
    [
        *fields_from_headers(
            "c",
            "scenario",
            "supplysector",
            "subsector",
            "technology",
            "variable",
            "value",
        ),
        *fields_from_headers("n", "adj_factor"),
        *fields_from_headers("i", "rule_number"),
    ],
    checks_types=True,
)

LAYOUTS = {
    layout.kind: layout for layout in (SIMULATION, OUTLOOK, ASSUMPTIONS, CONTROLS)
}
