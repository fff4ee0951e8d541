"""Compose the individual plans into the harmonization pipeline."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from seamline.operators.joins import broadcast_if_small
from seamline.parallel import run_concurrently
from seamline.plans import (
    assumptions,
    baseline,
    crosswalks,
    factors,
    outlook,
    quality,
    simulation,
)
from seamline.plans.basis import STANDARD, Basis
from seamline.plans.labels import with_subsector
from seamline.scratch import stage
from seamline.sources.tables import Tables


class Study:
    """The intermediate DataFrames of one harmonization, each built lazily on first access.

    ::

        sim_runs -> runs    -> simulation_means -+-> paired_cases        (simulation factors)
                                                 +-> aligned             (baseline, reports)
        outlook  -> figures -> outlook_means    -+-> classified_outlook  (outlook factors)
    """

    def __init__(
        self,
        tables: Tables,
        scenario_pair: baseline.ScenarioPair = baseline.BASE,
        basis: Basis = STANDARD,
    ) -> None:
        self.tables = tables
        self.pairing = scenario_pair
        if basis.indexed:
            tables.check("price_index")
            basis = basis.with_index(tables["price_index"])
        self.basis = basis

    @classmethod
    def of(cls, spark: SparkSession, folder: str, basis: Basis = STANDARD) -> Study:
        return cls(Tables(spark, folder), basis=basis)

    def stage(self, *names: str) -> None:
        """Materialize the named independent tables concurrently so that subsequent plans reuse the results."""

        def stage_table(name: str) -> None:
            setattr(self, name, stage(getattr(self, name)))

        run_concurrently(
            self.tables.spark, *(partial(stage_table, name) for name in names)
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        passenger_crosswalk = crosswalks.build_passenger_crosswalk(
            self.tables["powertrain_map"], self.tables["passenger_map"]
        )
        return broadcast_if_small(passenger_crosswalk)

    @cached_property
    def runs(self) -> DataFrame:
        return simulation.translate_runs(
            self.tables["sim_runs"], self.crosswalk, self.basis
        )

    @cached_property
    def simulation_means(self) -> DataFrame:
        return simulation.yearly_means(self.runs)

    @cached_property
    def figures(self) -> DataFrame:
        return outlook.translate_figures(self.tables["outlook"], self.basis)

    @cached_property
    def outlook_means(self) -> DataFrame:
        return outlook.yearly_means(self.figures, self.basis)

    @cached_property
    def aligned(self) -> DataFrame:
        # Build the outlook plan while the simulation plan blocks on the crosswalk's broadcast size check.
        means = run_concurrently(
            self.tables.spark, lambda: self.simulation_means, lambda: self.outlook_means
        )
        return baseline.align(*means, self.pairing, self.basis)

    @cached_property
    def new_assumptions(self) -> DataFrame:
        return assumptions.new_rows(
            assumptions.spliced_by_year(self.aligned, self.basis), self.basis
        )

    @cached_property
    def paired_cases(self) -> DataFrame:
        return factors.pair_cases(self.simulation_means, self.tables["size_class_map"])

    @cached_property
    def classified_outlook(self) -> DataFrame:
        return with_subsector(self.outlook_means, self.tables["size_class_map"])

    @cached_property
    def outlook_factors(self) -> DataFrame:
        return factors.outlook_factors(self.classified_outlook)

    @cached_property
    def factor_comparison(self) -> DataFrame:
        return factors.compare_factors(
            factors.simulation_factors(self.paired_cases), self.outlook_factors
        )

    @cached_property
    def violations(self) -> DataFrame:
        return quality.integrity_violations(
            baseline.find_unanchored_rows(self.aligned, self.basis),
            factors.find_unusable_high_rows(self.paired_cases),
            factors.find_unclassified_outlook_rows(self.classified_outlook),
        )
