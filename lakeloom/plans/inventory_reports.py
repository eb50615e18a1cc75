"""Cloud inventory and billing reports, each a function of ``(spark, folder)``.

``folder`` holds the landed tables ``inventory_listings``, ``billing_exports``,
``resource_prices`` and ``service_types``. Every report rebuilds the audited
resources from the listings with the same plan, so Catalyst prunes what a
report does not need (reports without costs never read the billing exports).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.numbering import with_numbers
from lakeloom.plans import billing as bl
from lakeloom.plans import inventory as inv
from lakeloom.session import materialize, scratch_dir
from lakeloom.sources.listings import listing_items, parsed_listings
from lakeloom.sources.tables import read_table


@dataclass
class Audit:
    listings: DataFrame
    scans: DataFrame
    gcp_grouped: DataFrame
    aws_grouped: DataFrame
    bills: DataFrame
    service_types: DataFrame

    @property
    def gcp(self) -> DataFrame:
        return self.gcp_grouped.drop("tag_group")

    @property
    def aws(self) -> DataFrame:
        return self.aws_grouped.drop("tag_group")

    @property
    def aws_allocated(self) -> DataFrame:
        # Counted per type and then joined to those counts, so the normalized resources are written once.
        return inv.allocate_costs(materialize(self.aws, "aws-resources"), self.bills, self.service_types)

    @property
    def resources(self) -> DataFrame:
        """Audited resources: both providers, AWS costs as allocated from bills."""
        return self._allocated(self.estimated)

    @property
    def tag_grouped(self) -> DataFrame:
        """:attr:`resources` with their ``tag_group``, for reports that sort by it."""
        return self._allocated(inv.audited(self.gcp_grouped, self.aws_grouped, "tag_group"), "tag_group")

    def _allocated(self, estimated: DataFrame, *keep: str) -> DataFrame:
        # Reports read them several times (counts per type, first sightings, sorting), so they are normalized and written once.
        known = materialize(estimated, "resources")
        gcp, aws = (known.where(F.col("provider") == provider) for provider in ("gcp", "aws"))
        return inv.audited(gcp, inv.allocate_costs(aws, self.bills, self.service_types), *keep)

    @property
    def estimated(self) -> DataFrame:
        """Both providers with price estimates only (no billing data)."""
        return inv.audited(self.gcp, self.aws)


def _audit(spark: SparkSession, folder: str) -> Audit:
    listings = read_table(spark, folder, "inventory_listings")
    prices = read_table(spark, folder, "resource_prices")
    # Each provider's resources read only that provider's listings, so no listing is parsed twice.
    scan_rows = inv.scans(listings)
    costs = bl.service_costs(read_table(spark, folder, "billing_exports"))
    return Audit(
        listings=listings,
        scans=scan_rows,
        gcp_grouped=inv.listed_gcp_resources(listings, prices, ["tag_group"]),
        aws_grouped=inv.listed_aws_resources(listings, prices, ["tag_group"]),
        bills=inv.scan_bills(scan_rows, costs),
        service_types=read_table(spark, folder, "service_types"),
    )


def inventory_listing_parse(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed item of every listing, with the item as JSON text."""
    return parsed_listings(read_table(spark, folder, "inventory_listings"))


def gcp_inventory_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(spark, folder).gcp


def aws_inventory_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(spark, folder).aws


def service_costs_30d(spark: SparkSession, folder: str) -> DataFrame:
    return bl.service_costs(read_table(spark, folder, "billing_exports"))


def billing_line_items(spark: SparkSession, folder: str) -> DataFrame:
    return bl.line_items(read_table(spark, folder, "billing_exports"))


def service_cost_trend(spark: SparkSession, folder: str) -> DataFrame:
    return bl.service_trend(read_table(spark, folder, "billing_exports"))


def aws_cost_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(spark, folder).aws_allocated.select(
        "scan_id", "scan_ordinal", "item_index", "resource_id", "resource_type", "estimate", "monthly_cost", "allocated"
    )


def unallocated_bills(spark: SparkSession, folder: str) -> DataFrame:
    a = _audit(spark, folder)
    return inv.unallocated(a.aws, a.bills, a.service_types)


def project_totals(spark: SparkSession, folder: str) -> DataFrame:
    return inv.project_totals(_audit(spark, folder).resources)


def cost_change_by_project(spark: SparkSession, folder: str) -> DataFrame:
    a = _audit(spark, folder)
    return inv.cost_changes(a.resources, a.scans)


def allocated_cost_by_tag_group(spark: SparkSession, folder: str) -> DataFrame:
    return inv.allocated_by_tag_group(_audit(spark, folder).aws_allocated)


def tag_group_totals(spark: SparkSession, folder: str) -> DataFrame:
    return inv.tag_group_totals(_audit(spark, folder).resources)


def cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    return inv.cost_summary(_audit(spark, folder).resources)


def cost_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return inv.cost_by_location(_audit(spark, folder).resources)


def untagged_resources(spark: SparkSession, folder: str) -> DataFrame:
    return inv.untagged(_audit(spark, folder).resources)


def stopped_resource_costs(spark: SparkSession, folder: str) -> DataFrame:
    return inv.idle_costs(_audit(spark, folder).resources)


def tag_key_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return inv.tag_key_coverage(_audit(spark, folder).estimated)


def inventory_scan_diff(spark: SparkSession, folder: str) -> DataFrame:
    a = _audit(spark, folder)
    return inv.scan_diff(a.estimated, a.scans)


def resource_numbering(spark: SparkSession, folder: str) -> DataFrame:
    return inv.numbered(_audit(spark, folder).tag_grouped, ["scan_id", "scan_ordinal", "item_index", "resource_id"]).select(
        "scan_id", "number", "scan_ordinal", "item_index", "resource_id"
    )


def inventory_export(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered inventory of every scan, also written as JSON lines per scan."""
    # Persisted rather than written: rows stay in their sorted partitions and need no second global sort.
    ranked = inv.ranked(_audit(spark, folder).tag_grouped).persist(StorageLevel.DISK_ONLY)
    rows = inv.export_rows(with_numbers(ranked, ["scan_id"]))
    export = write_per_scan(rows, scratch_dir(spark, "inventory-export"), "number", in_order=True)
    ranked.unpersist()
    return export


def selection_savings(spark: SparkSession, folder: str) -> DataFrame:
    return inv.selection_savings(inv.numbered(_audit(spark, folder).tag_grouped, ["scan_id", "monthly_cost"]))


def write_per_scan(rows: DataFrame, path: str, order: str, in_order: bool = False) -> DataFrame:
    """Write ``rows`` as JSON lines in one folder per scan, in ``order`` within each scan.

    The rows are globally sorted by (scan, ``order``), so a large scan spreads
    over many tasks; its part files, read in name order, list it in order. NULL
    fields are written as JSON nulls. Returns the written rows read back.
    ``in_order`` says that the partitions follow each other in this order already.
    """
    schema = rows.schema
    # A scan id that can't be NULL spares the writer a second sort, by scan alone, which need not keep the order.
    named = rows.withColumn("scan_id", F.coalesce("scan_id", F.lit("")))
    ordered = named.sortWithinPartitions("scan_id", order) if in_order else named.orderBy("scan_id", order)
    ordered.write.partitionBy("scan_id").option("ignoreNullFields", "false").mode("errorifexists").json(path)
    back = rows.sparkSession.read.schema(schema).json(path)
    return back.select(*schema.names)


def inventory_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit job: numbered export and cost summary written per scan; returns the export rows.

    The audited resources are numbered once (a global sort, kept on disk) and
    both outputs are derived from them. Nothing is changed or deleted in the
    inventory; the job only reports.
    """
    out = scratch_dir(spark, "inventory-audit")
    ranked = inv.ranked(_audit(spark, folder).tag_grouped).persist(StorageLevel.DISK_ONLY)
    export = write_per_scan(inv.export_rows(with_numbers(ranked, ["scan_id"])), f"{out}/export", "number", in_order=True)
    write_per_scan(inv.cost_summary(ranked), f"{out}/summary", "sort_order")
    ranked.unpersist()
    return export


def listing_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that yielded nothing, per scan, provider and type: empty, failed or unreadable output."""
    listings = read_table(spark, folder, "inventory_listings")
    items = listing_items(listings).select("scan_ordinal").distinct()
    empty = listings.join(items, "scan_ordinal", "left_anti")
    reason = (
        F.when(F.trim("payload") == "", F.lit("empty"))
        .when(F.try_parse_json("payload").isNull(), F.lit("unreadable"))
        .otherwise(F.lit("no_items"))
    )
    return empty.groupBy("scan_id", "provider", "resource_type", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("listings")
    )
