"""Parse land cluster files and unpivot them to long format.

Each land region has up to four wide files with one line per cluster: ``yield``, ``evap`` and
``deficit`` with a column per crop combination, and ``precip`` with a single value. Columns and
line order differ between files, so cells are matched by cluster ID and column name only.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    get,
    min_by,
    substring,
    substring_index,
)

from gridloom.functions.codes import compose_code, pad_cluster_id, parse_crop_label
from gridloom.functions.text import strip, to_double
from gridloom.operators.joins import Lookup
from gridloom.operators.relational import filter_by_codes
from gridloom.structure.geography import land_regions

CROP_FILES = ("yield", "evap", "deficit")
FILE_KINDS = (*CROP_FILES, "precip")

# Yield files start with ten cluster metadata fields; the other files start with only the ID.
YIELD_LEADING_FIELDS = 10


class ClusterFiles:
    """Parser for the cluster files of the countries in the model.

    ``lines_df`` has ``country``, ``file_kind``, ``raw_line`` and a ``position`` within the file.
    """

    def __init__(self, lines_df: DataFrame, countries_df: DataFrame):
        self._lines = filter_by_codes(lines_df, "file_kind", FILE_KINDS)
        self.regions = land_regions(countries_df)

    @cached_property
    def _headers(self) -> Lookup:
        headers_df = self._lines.groupBy("country", "file_kind").agg(
            F.min("position").alias("header_position"),
            min_by("raw_line", "position").alias("header"),
        )
        return Lookup(
            headers_df.join(self.regions.select("country", "entry_id"), "country")
        )

    @cached_property
    def columns(self) -> Lookup:
        """Lookup of each country's crop combinations and their field indexes (``yield_at`` etc.).

        ``entry_id`` is the country's position in the model. If a combination is duplicated, the
        leftmost column is used. The index is null for files that lack the combination.
        """
        header_fields_df = (
            self._headers.rows.filter("file_kind <> 'precip'")
            .selectExpr("*", "posexplode(split(header, ',')) AS (field, heading)")
            .filter(f"field >= IF(file_kind = 'yield', {YIELD_LEADING_FIELDS}, 1)")
            .withColumn("label", parse_crop_label(strip(col("heading"))))
        )
        index_exprs = (
            f"min(IF(file_kind = '{kind}', field, NULL)) {kind}_at"
            for kind in CROP_FILES
        )
        return Lookup(
            header_fields_df.groupBy("country", "entry_id", "label.combo", "label.crop")
            .agg(*map(expr, index_exprs))
            .filter("combo IS NOT NULL")
        )

    @cached_property
    def _records(self) -> DataFrame:
        """One row per cluster, with the fields of its last line in each file.

        Files are combined before their lines are split. This shuffles each line once, whereas
        joining the unpivoted files would shuffle every cell.
        """
        lines_df = self._headers.attach_to(
            self._lines, ["country", "file_kind"], ["raw_line"]
        )
        cluster_id = pad_cluster_id(strip(substring_index("raw_line", ",", 1)))
        last_line_exprs = (
            f"split(max_by(raw_line, position) FILTER (WHERE file_kind = '{kind}'), ',')"
            f" AS {kind}_fields"
            for kind in FILE_KINDS
        )
        return (
            lines_df.filter("position <> header_position")
            .groupBy("country", cluster_id.alias("cluster_id"))
            .agg(*map(expr, last_line_exprs))
            .filter("cluster_id <> ''")
            .withColumns(
                {
                    "technology": compose_code("LNDAGR{country}C{cluster_id}"),
                    "precip": to_double(get("precip_fields", 1)),
                }
            )
        )

    def clusters(self) -> DataFrame:
        """Return the clusters in the yield files, with their ``technology`` and ``precip``."""
        return self._records.filter("yield_fields IS NOT NULL")

    def cells(self) -> DataFrame:
        """Unpivot to one row per file, cluster and combination (one per cluster for ``precip``)."""
        joined_df = self.columns.attach_to(self._records, ["country"], ["cluster_id"])
        stack_args = ", ".join(
            f"'{kind}', {kind}_at IS NOT NULL AND {kind}_fields IS NOT NULL, "
            f"get({kind}_fields, {kind}_at)"
            for kind in CROP_FILES
        )
        key_cols = ["country", "file_kind", "cluster_id"]
        crops_df = (
            joined_df.selectExpr(
                "*", f"stack(3, {stack_args}) AS (file_kind, is_present, cell)"
            )
            .filter("is_present")
            .select(*key_cols, "combo", "crop", to_double(col("cell")).alias("val"))
        )
        precip_df = self._records.filter("precip_fields IS NOT NULL").selectExpr(
            "country", "'precip' AS file_kind", "cluster_id", "precip AS val"
        )
        return crops_df.unionByName(precip_df, allowMissingColumns=True)

    def measures(self) -> DataFrame:
        """Return one row of yield and water measures per cluster and combination in a yield file."""
        joined_df = self.columns.attach_to(self.clusters(), ["country"], ["cluster_id"])
        value_cols = {
            kind: to_double(get(f"{kind}_fields", f"{kind}_at")) for kind in CROP_FILES
        }
        return joined_df.filter("yield_at IS NOT NULL").select(
            "country",
            "cluster_id",
            "combo",
            "crop",
            "technology",
            substring("combo", -2, 1).alias("intensity"),
            substring("combo", -1, 1).alias("water_kind"),
            value_cols["yield"].alias("crop_yield"),
            "precip",
            value_cols["evap"].alias("evap"),
            value_cols["deficit"].alias("deficit"),
        )

    def gaps(self) -> DataFrame:
        """Count the clusters, crop modes and missing values of each measure per land region.

        Only irrigated modes require a deficit. A region without a yield file gets zero counts.
        """
        missing_conditions = {
            "no_yield": "crop_yield IS NULL",
            "no_precip": "precip IS NULL",
            "no_evap": "evap IS NULL",
            "no_deficit": "deficit IS NULL AND water_kind <> 'R'",
        }
        counts_df = (
            self.measures()
            .groupBy("country")
            .agg(
                count_distinct("cluster_id").alias("n_clusters"),
                count("*").alias("n_modes"),
                *(
                    expr(f"count_if({cond}) AS {name}")
                    for name, cond in missing_conditions.items()
                ),
            )
        )
        return (
            self.regions.select("country").join(counts_df, "country", "left").fillna(0)
        )
