"""Map simulated powertrains to the model's technologies through a bridge vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.functions.labels import classify, recode
from seamline.operators.crosswalk import audit_crosswalk, compose_crosswalk
from seamline.operators.joins import broadcast_if_small, join_on, union_by_name
from seamline.operators.merges import upsert
from seamline.plans.labels import with_subsector
from seamline.vocabulary import MODE, SECTOR

# Corrections to the mapping tables: the sentinel for unused powertrains, a name that the simulation
# spells out, plug-in hybrids (not in the model), and hybrids (which the bridge classifies as petrol).
NOT_SELECTED = "not_selected"
RENAMED_POWERTRAINS = {"Conv CI": "Conventional CI"}
EXCLUDED_POWERTRAINS = "EREVPHEV"
TECHNOLOGY_OVERRIDES = {"SplitHEV": "Hybrid Liquids"}

# The bridge classes treated as cars, and the freight variants merged into a single technology.
CAR_CLASSES = ["Compact", "Midsize", "Pickup", "SUV"]
MERGED_FREIGHT_TECHNOLOGIES = {"BEV": "BEV"}


def build_passenger_crosswalk(
    powertrain_map: DataFrame, passenger_map: DataFrame
) -> DataFrame:
    """Map each car ``powertrain`` to its outlook ``display_name``, ``bridge_tech``, ``technology`` and ``sector``."""
    cars = passenger_map.where(F.col("bridge_class").isin(CAR_CLASSES))
    return _build_crosswalk(powertrain_map, "LDV", cars, SECTOR)


def build_freight_crosswalk(
    powertrain_map: DataFrame, freight_map: DataFrame
) -> DataFrame:
    """Build the crosswalk for medium and heavy vehicles, with the same schema as the passenger crosswalk."""
    merged_tech = F.nvl(
        classify("bridge_tech", MERGED_FREIGHT_TECHNOLOGIES), F.col("bridge_tech")
    )
    return _build_crosswalk(
        powertrain_map,
        "MHDV",
        freight_map.withColumn("bridge_tech", merged_tech),
        "Freight",
    )


def _build_crosswalk(
    powertrain_map: DataFrame, vehicle_class: str, technologies: DataFrame, sector: str
) -> DataFrame:
    powertrain = F.nvl(
        recode("vehicle_detail", RENAMED_POWERTRAINS), F.col("vehicle_detail")
    )
    powertrains = powertrain_map.where(
        f"vehicle_class = '{vehicle_class}' AND bridge_tech != '{NOT_SELECTED}'"
    ).select(
        powertrain.alias("powertrain"),
        F.expr("vehicle_detail_display AS display_name"),
        "bridge_tech",
    )
    return compose_crosswalk(
        powertrains,
        technologies,
        source="powertrain",
        bridge="bridge_tech",
        target="technology",
        exclude=EXCLUDED_POWERTRAINS,
        overrides=TECHNOLOGY_OVERRIDES,
    ).withColumn("sector", F.lit(sector))


def audit_mappings(passenger_map: DataFrame, size_class_map: DataFrame) -> DataFrame:
    """List the label pairs of three mappings, flagging source labels that map to more than one target."""
    cars = passenger_map.where(
        (F.col("sector") == SECTOR) & F.col("bridge_class").isin(CAR_CLASSES)
    )
    mappings = {
        "passenger_class": cars.select("bridge_class", "size_class"),
        "passenger_tech": cars.select("bridge_tech", "technology"),
        "size_class": size_class_map.select("size_class", "rev_size_class"),
    }
    label_pairs = [
        df.toDF("source_label", "target_label").withColumn("mapping", F.lit(name))
        for name, df in mappings.items()
    ]
    return audit_crosswalk(
        union_by_name(*label_pairs), ["mapping", "source_label"], "target_label"
    )


def suggest_subsectors(used_classes: DataFrame, size_class_map: DataFrame) -> DataFrame:
    """Suggest a ``size_class_map`` row for each ``region`` and ``size_class`` in use with a failed lookup ``status``.

    If the region's existing rows for the class agree on a subsector, they are merged. Otherwise the suggestion
    is the most common target among valid mappings, with its ``share``; ties are broken by code-point order.
    The ``action`` is ``add`` (insert the row), ``replace`` (overwrite the key's rows) or ``none`` (no target found).
    """
    keys = ["region", "size_class"]
    failed = with_subsector(
        used_classes.select(*keys).distinct(), size_class_map
    ).where("status != 'ok'")
    target = "min(struct(rev_size_class, rev_mode)) FILTER (WHERE rev_size_class IS NOT NULL)"
    region_targets = (
        size_class_map.where(F.col("mode") == MODE)
        .groupBy(*keys)
        .agg(
            F.expr(
                f"if(min(rev_size_class) = max(rev_size_class), {target}, NULL) AS own"
            ),
            F.expr("count(*) AS n_rows"),
        )
    )
    target_counts = (
        region_targets.where("n_rows = 1 AND own IS NOT NULL")
        .groupBy("size_class", "own")
        .count()
    )
    top_targets = target_counts.groupBy("size_class").agg(
        F.expr("min(struct(-count, own)).own AS favourite"),
        F.expr("max(count) / sum(count) AS share"),
    )
    joined = join_on(
        join_on(failed, region_targets, keys, "left"),
        broadcast_if_small(top_targets),
        ["size_class"],
        "left",
    )
    return joined.withColumn("target", F.expr("nvl(own, favourite)")).selectExpr(
        "region",
        f"'{MODE}' AS mode",
        "size_class",
        "target.rev_mode",
        "target.rev_size_class",
        "CASE WHEN target IS NULL THEN 'none' WHEN status = 'unmatched' THEN 'add' ELSE 'replace' END AS action",
        "status",
        "if(own IS NULL, share, NULL) AS share",
    )


def apply_suggestions(size_class_map: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Upsert the ``add`` and ``replace`` suggestions from ``suggest_subsectors`` into the mapping."""
    updates = suggestions.where("action != 'none'").select(*size_class_map.columns)
    return upsert(size_class_map, updates, ["region", "mode", "size_class"])
