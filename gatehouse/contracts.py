"""Declarative contracts for the six weekly healthcare deliveries.

A contract names a dataset's file columns (in file order), the mandatory ones,
its key, coded columns with their allowed values, date pairs that must be in
order, inclusive row bounds and the datasets it depends on. Raw tables carry
the file columns in lower case plus ``run_id`` (and ``bad_line`` for datasets
whose lines can fail to split); the delivered header spells them upper case,
except the id column, which is spelled ``Id``.

Everything downstream (checks, gate, staging, profiles) reads these objects,
so a new dataset is added by declaring a contract, not by writing code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Mapping

# Encounter classes accepted by the gate (exact, lower case).
ENCOUNTER_CLASSES = (
    "ambulatory", "emergency", "inpatient", "wellness", "urgentcare",
    "outpatient", "home", "virtual", "hospice", "snf",
)


@dataclass(frozen=True)
class Contract:
    name: str
    columns: tuple[str, ...]
    mandatory: tuple[str, ...]
    id_column: str | None = None
    composite_key: tuple[str, ...] = ()
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    chronology: tuple[tuple[str, str], ...] = ()
    min_rows: int = 1
    max_rows: int = 5_000_000
    depends_on: tuple[str, ...] = ()
    snapshot: bool = False
    has_bad_line: bool = False

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def header(self) -> tuple[str, ...]:
        """Declared header names, as a delivered file spells them."""
        return tuple(header_name(c) for c in self.columns)

    @property
    def duplicate_key(self) -> tuple[str, ...]:
        return (self.id_column,) if self.id_column else self.composite_key


def header_name(column: str) -> str:
    return "Id" if column == "id" else column.upper()


ORGANIZATIONS = Contract(
    name="organizations",
    columns=("id", "name", "address", "city", "state", "zip", "lat", "lon",
             "phone", "revenue", "utilization", "npi"),
    mandatory=("id", "name"),
    id_column="id",
    min_rows=1, max_rows=100_000,
    snapshot=True,
)

PROVIDERS = Contract(
    name="providers",
    columns=("id", "organization", "name", "gender", "speciality", "address",
             "city", "state", "zip", "lat", "lon", "encounters", "procedures",
             "npi"),
    mandatory=("id", "organization", "name"),
    id_column="id",
    allowed_values={"gender": ("M", "F")},
    min_rows=1, max_rows=100_000,
    depends_on=("organizations",),
    snapshot=True,
)

PAYERS = Contract(
    name="payers",
    columns=("id", "name", "ownership", "address", "city",
             "state_headquartered", "zip", "phone", "amount_covered",
             "amount_uncovered", "revenue", "covered_encounters",
             "uncovered_encounters", "covered_medications",
             "uncovered_medications", "covered_procedures",
             "uncovered_procedures", "covered_immunizations",
             "uncovered_immunizations", "unique_customers", "qols_avg",
             "member_months"),
    mandatory=("id", "name"),
    id_column="id",
    min_rows=1, max_rows=10_000,
    snapshot=True,
)

PATIENTS = Contract(
    name="patients",
    columns=("id", "birthdate", "deathdate", "ssn", "drivers", "passport",
             "prefix", "first", "middle", "last", "suffix", "maiden",
             "marital", "race", "ethnicity", "gender", "birthplace", "address",
             "city", "state", "county", "fips", "zip", "lat", "lon",
             "healthcare_expenses", "healthcare_coverage", "income"),
    mandatory=("id", "birthdate", "first", "last", "gender"),
    id_column="id",
    allowed_values={"gender": ("M", "F"), "marital": ("M", "S", "D", "W")},
    chronology=(("birthdate", "deathdate"),),
    min_rows=1, max_rows=1_000_000,
    snapshot=True,
)

ENCOUNTERS = Contract(
    name="encounters",
    columns=("id", "start", "stop", "patient", "organization", "provider",
             "payer", "encounterclass", "code", "description",
             "base_encounter_cost", "total_claim_cost", "payer_coverage",
             "reasoncode", "reasondescription"),
    mandatory=("id", "start", "patient", "organization", "provider",
               "encounterclass"),
    id_column="id",
    allowed_values={"encounterclass": ENCOUNTER_CLASSES},
    chronology=(("start", "stop"),),
    min_rows=1, max_rows=5_000_000,
    depends_on=("organizations", "providers", "payers", "patients"),
    has_bad_line=True,
)

CONDITIONS = Contract(
    name="conditions",
    columns=("start", "stop", "patient", "encounter", "system", "code",
             "description"),
    mandatory=("start", "patient", "encounter", "code"),
    composite_key=("patient", "encounter", "code"),
    chronology=(("start", "stop"),),
    min_rows=0, max_rows=5_000_000,
    depends_on=("patients", "encounters"),
)

# Delivery order of the six datasets.
CONTRACTS: dict[str, Contract] = {
    c.name: c for c in (ORGANIZATIONS, PROVIDERS, PAYERS, PATIENTS, ENCOUNTERS,
                        CONDITIONS)
}
DATASETS: tuple[str, ...] = tuple(CONTRACTS)

# Check families in the order they are reported and stored in the audit log.
CHECK_FAMILIES = (
    "parseability", "schema", "mandatory_fields", "id_format",
    "allowed_values", "chronology", "duplicates", "row_count_sanity",
)


def transitive_dependencies(contracts: Mapping[str, Contract] = CONTRACTS
                            ) -> dict[str, frozenset[str]]:
    """Every dataset's direct and indirect dependencies (graph is acyclic)."""
    closure: dict[str, frozenset[str]] = {}

    def visit(name: str, trail: tuple[str, ...]) -> frozenset[str]:
        if name in closure:
            return closure[name]
        if name in trail:
            raise ValueError(f"dependency cycle through {name}")
        deps: set[str] = set()
        contract = contracts.get(name)
        for dep in (contract.depends_on if contract else ()):
            deps.add(dep)
            deps |= visit(dep, trail + (name,))
        closure[name] = frozenset(deps)
        return closure[name]

    for dataset in contracts:
        visit(dataset, ())
    return closure


def with_bounds(overrides: Mapping[str, tuple[int, int]] | None,
                contracts: Mapping[str, Contract] = CONTRACTS
                ) -> dict[str, Contract]:
    """Contracts with row bounds replaced, e.g. for a larger deployment."""
    from dataclasses import replace
    result = dict(contracts)
    for name, (lo, hi) in (overrides or {}).items():
        result[name] = replace(result[name], min_rows=lo, max_rows=hi)
    return result
