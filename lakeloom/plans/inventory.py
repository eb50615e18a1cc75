"""Cloud inventory audit: listings → normalized resources → allocated costs → numbered inventory.

Scans list every project (GCP) or account (AWS) per resource type and region.
Items are normalized into one common resource record per provider, AWS price
estimates are replaced by billed service costs split evenly over the account's
resources of the matching type, and each scan's resources are numbered in the
order an operator reviews them: provider, organization, project, tag group,
type. Every step is a DataFrame plan; small lookup tables (prices, service
types, per-scan summaries) are joined as Spark sees fit, which at their sizes
means broadcast joins decided on measured sizes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions import listed_values as lv
from lakeloom.functions.json_values import field, is_string, last_wins_map, once, present_text, text, text_map
from lakeloom.functions.money import cost_label, round_cents
from lakeloom.operators.numbering import number_within, ranked_rows
from lakeloom.session import materialize

NO_ORG = "No Organization"

# GCP resource types: (name, location, status, details) paths into a listed item.
GCP_FIELDS = {
    "Compute Instance": ("$.name", "$.zone", "$.status", "$.machineType"),
    "GKE Cluster": ("$.name", "$.location", "$.status", "$.currentNodeCount"),
    "Cloud SQL Instance": ("$.name", "$.region", "$.state", "$.databaseVersion"),
    "Composer Environment": ("$.name", "$.location", "$.state", None),
    "Cloud Function": ("$.name", "$.region", "$.status", "$.runtime"),
    "Cloud Run Service": ("$.metadata.name", "$.metadata.labels['serving.example.com/location']", None, None),
    "BigQuery Dataset": ("$.datasetReference.datasetId", "$.location", None, None),
    "GCS Bucket": ("$.name", "$.location", None, "$.storageClass"),
}
# Where GCP items keep their labels, in order of preference.
GCP_LABEL_PATHS = ("$.labels", "$.metadata.labels", "$.resourceLabels")

# AWS resource types: (id, status, details) paths; None id means the item is a bare name.
AWS_FIELDS = {
    "EC2 Instance": ("$.InstanceId", "$.State.Name", "$.InstanceType"),
    "RDS Instance": ("$.DBInstanceIdentifier", "$.DBInstanceStatus", "$.DBInstanceClass"),
    "ECS Cluster": ("$.clusterName", "$.status", "$.registeredContainerInstancesCount"),
    "Lambda Function": ("$.FunctionName", "$.State", "$.Runtime"),
    "RDS Cluster": ("$.DBClusterIdentifier", "$.Status", "$.Engine"),
    "ElastiCache Cluster": ("$.CacheClusterId", "$.CacheClusterStatus", "$.CacheNodeType"),
    "S3 Bucket": ("$.Name", None, None),
    "EKS Cluster": (None, None, None),
    "DynamoDB Table": (None, None, None),
}
# The one AWS type listed account-wide rather than per region.
GLOBAL_TYPE = "S3 Bucket"

# Statuses of resources that no longer run but may still be billed.
IDLE_STATUSES = ("STOPPED", "STOPPING", "TERMINATED", "SUSPENDED")

RESOURCE_COLUMNS = [
    "scan_id", "scan_ordinal", "item_index", "provider", "org", "project", "resource_type", "resource_id",
    "name", "location", "tags", "monthly_cost", "status", "details",
]


def _no_tags() -> Column:
    return F.create_map().cast("map<string,string>")


def _by_type(paths: dict[str, str | None], item: Column) -> Column:
    """The value at each type's path, as one CASE over ``resource_type``."""
    out = None
    for rtype, path in paths.items():
        if path is None:
            continue
        value = field(item, path)
        out = F.when(F.col("resource_type") == rtype, value) if out is None else out.when(F.col("resource_type") == rtype, value)
    return F.lit(None).cast("variant") if out is None else out


def _after_last_slash(c: Column) -> Column:
    return F.substring_index(c, "/", -1)


def _unique_prices(prices: DataFrame, provider: str) -> DataFrame:
    return prices.where(F.col("provider") == provider).select("resource_type", "size", "monthly_cost").distinct()


def gcp_resources(items: DataFrame, prices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """GCP listing items as common resource records (one per item); ``keep`` names listing columns to carry."""
    gcp = items.where(F.col("provider") == "gcp")
    item = F.col("item_v")
    name_v = _by_type({t: f[0] for t, f in GCP_FIELDS.items()}, item)
    loc_v = _by_type({t: f[1] for t, f in GCP_FIELDS.items()}, item)
    status_v = _by_type({t: f[2] for t, f in GCP_FIELDS.items()}, item)
    details_v = _by_type({t: f[3] for t, f in GCP_FIELDS.items()}, item)
    label_maps = [text_map(field(item, p)) for p in GCP_LABEL_PATHS]
    tags = F.coalesce(*[once(m, lambda labels: F.when(F.size(labels) > 0, labels)) for m in label_maps], _no_tags())
    values = gcp.select(
        "scan_id", "scan_ordinal", "item_index", "provider", "org", "project", "resource_type", "has_billing", *keep,
        name_v.alias("__name"), loc_v.alias("__location"), status_v.alias("__status"), details_v.alias("__details"),
        tags.alias("tags"),
    )
    shaped = values.select(
        "scan_id", "scan_ordinal", "item_index", "provider",
        F.coalesce("org", F.lit(NO_ORG)).alias("org"),
        "project", "resource_type", "has_billing", *keep,
        present_text("__name", "").alias("name"),
        _after_last_slash(present_text("__location", "global")).alias("location"),
        F.upper(present_text("__status", "ACTIVE")).alias("status"),
        _after_last_slash(present_text("__details", "")).alias("details"),
        "tags",
    )
    return _priced_gcp(shaped, prices, keep)


def _priced_gcp(shaped: DataFrame, prices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    price = _unique_prices(prices, "gcp").where(F.col("size").isNull()).select(
        "resource_type", F.col("monthly_cost").alias("__price")
    )
    priced = shaped.join(price, "resource_type", "left")
    return priced.select(
        "scan_id", "scan_ordinal", "item_index", "provider", "org", "project", "resource_type",
        F.concat_ws("/", "project", "resource_type", "name").alias("resource_id"),
        "name", "location", "tags",
        F.when(F.col("has_billing"), F.col("__price")).otherwise(F.lit(0.0)).alias("monthly_cost"),
        "status", "details", *keep,
    )


def _aws_tags(listed: str) -> Column:
    """A column of listed tag pairs as a map; empty keys dropped, later pairs win."""

    def pick(t: Column, upper: str, lower: str) -> Column:
        return F.coalesce(field(t, f"$.{upper}"), field(t, f"$.{lower}"))

    entries = F.transform(
        F.coalesce(F.try_variant_get(listed, "$", "array<variant>"), F.array().cast("array<variant>")),
        lambda t: F.struct(
            present_text(pick(t, "Key", "key"), None).alias("key"),
            F.coalesce(text(pick(t, "Value", "value")), F.lit("")).alias("value"),
        ),
    )
    # Pairs of strings, which nearly all are, are read as such, without looking at each value's type.
    plain = F.transform(
        F.variant_get(listed, "$", "array<struct<Key:string,Value:string>>"),
        lambda t: F.struct(F.nullif(t["Key"], F.lit("")).alias("key"), F.coalesce(t["Value"], F.lit("")).alias("value")),
    )
    pairs = F.when(F.schema_of_variant(listed) == "ARRAY<OBJECT<Key: STRING, Value: STRING>>", plain).otherwise(entries)
    return last_wins_map(F.filter(pairs, lambda e: e["key"].isNotNull()))


def aws_resources(
    items: DataFrame, prices: DataFrame, keep: Sequence[str] = (), buckets_once: bool = True
) -> DataFrame:
    """AWS listing items as common resource records; a bucket is kept once per scan and account.

    ``keep`` names listing columns to carry; ``buckets_once=False`` keeps every
    bucket sighting (needed where rows arrive as a stream).
    """
    aws = items.where(F.col("provider") == "aws")
    item = F.col("item_v")
    is_name = is_string(item)
    id_v = _by_type({t: f[0] for t, f in AWS_FIELDS.items()}, item)
    status_v = _by_type({t: f[1] for t, f in AWS_FIELDS.items()}, item)
    details_v = _by_type({t: f[2] for t, f in AWS_FIELDS.items()}, item)
    bare_type = F.col("resource_type").isin(*[t for t, f in AWS_FIELDS.items() if f[0] is None])
    rid = (
        F.when(is_name, F.variant_get(item, "$", "string"))
        .when(bare_type, F.to_json(item))
        .otherwise(present_text("__id", ""))
    )
    values = aws.select(
        "scan_id", "scan_ordinal", "item_index", "provider", "org", "project", "region", "resource_type", *keep, "item_v",
        id_v.alias("__id"), status_v.alias("__status"), details_v.alias("__details"),
        F.coalesce(field(item, "$.Tags"), field(item, "$.TagList")).alias("__tags"),
    )
    shaped = values.select(
        "scan_id", "scan_ordinal", "item_index", "provider",
        F.coalesce("org", F.lit(NO_ORG)).alias("org"),
        "project", "region", "resource_type", *keep,
        rid.alias("rid"),
        F.upper(present_text("__status", "ACTIVE")).alias("status"),
        present_text("__details", "").alias("details"),
        F.when(F.col("__tags").isNull(), _no_tags()).otherwise(_aws_tags("__tags")).alias("tags"),
    )
    if buckets_once:
        is_bucket = F.col("resource_type") == GLOBAL_TYPE
        shaped = shaped.where(~is_bucket).unionByName(_first_sightings(shaped.where(is_bucket)))
    return _priced_aws(shaped, prices, keep)


def _first_sightings(buckets: DataFrame) -> DataFrame:
    # Spark keeps only the first sightings of each task before it shuffles them.
    sightings = Window.partitionBy("scan_id", "project", "rid").orderBy("scan_ordinal", "item_index")
    return buckets.withColumn("__sighting", F.rank().over(sightings)).where(F.col("__sighting") == 1).drop("__sighting")


def _priced_aws(shaped: DataFrame, prices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    aws_prices = _unique_prices(prices, "aws")
    sized = aws_prices.where(F.col("size").isNotNull()).select(
        "resource_type", F.col("size").alias("details"), F.col("monthly_cost").alias("__sized")
    )
    default = aws_prices.where(F.col("size").isNull()).select("resource_type", F.col("monthly_cost").alias("__default"))
    priced = shaped.join(sized, ["resource_type", "details"], "left").join(default, "resource_type", "left")
    return priced.select(
        "scan_id", "scan_ordinal", "item_index", "provider", "org", "project", "resource_type",
        F.concat_ws("/", "project", F.coalesce("region", F.lit("")), "resource_type", "rid").alias("resource_id"),
        F.coalesce(F.try_element_at("tags", F.lit("Name")), F.try_element_at("tags", F.lit("name")), F.col("rid")).alias("name"),
        F.when(F.col("resource_type") == GLOBAL_TYPE, F.lit("global")).otherwise(F.col("region")).alias("location"),
        "tags",
        F.coalesce("__sized", "__default").alias("monthly_cost"),
        "status", "details", *keep,
    )


def _listed(listings: DataFrame, read: Callable[[str, Any], lv.Values]) -> DataFrame:
    """One row per listed item with its values as text, NULL where missing."""
    source = listings.select(
        F.col("scan_ordinal").cast("bigint").alias("scan_ordinal"), "scan_id", "provider",
        F.coalesce("org", F.lit(NO_ORG)).alias("org"), "project", "region", "resource_type", "has_billing", "payload",
    )
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema if f.name != "payload")
    return source.mapInArrow(lv.item_reader(read), f"{columns}, {lv.VALUES}").withColumn(
        "status", F.upper(F.coalesce("status", F.lit("ACTIVE")))
    ).withColumn("details", F.coalesce("details", F.lit("")))


def listed_gcp_resources(listings: DataFrame, prices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`gcp_resources` of whole listings, for reports over all of them; ``keep`` can also name ``tag_group``."""
    shaped = _listed(listings.where(F.col("provider") == "gcp"), lv.labelled(GCP_FIELDS, GCP_LABEL_PATHS)).select(
        "*", F.coalesce("id", F.lit("")).alias("name")
    ).withColumn("location", _after_last_slash(F.coalesce("location", F.lit("global")))).withColumn("details", _after_last_slash(F.col("details")))
    return _priced_gcp(shaped, prices, keep)


def listed_aws_resources(listings: DataFrame, prices: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`aws_resources` of whole listings, for reports over all of them."""
    aws = listings.where(F.col("provider") == "aws")
    # Told apart before they are read, so that no listing is read twice.
    is_bucket = F.col("resource_type") == GLOBAL_TYPE
    others, buckets = (
        _listed(aws.where(part), lv.paired(AWS_FIELDS)).withColumn("rid", F.coalesce("id", F.lit(""))).drop("location") for part in (~is_bucket, is_bucket)
    )
    return _priced_aws(others.unionByName(_first_sightings(buckets)), prices, keep)


def scans(listings: DataFrame) -> DataFrame:
    """One row per scan: its earliest listing time and the UTC day it bills against."""
    return listings.groupBy("scan_id").agg(F.min("scanned_at").alias("first_at")).select(
        "scan_id", "first_at", F.to_date("first_at").alias("as_of")
    )


def scan_bills(scan_rows: DataFrame, costs: DataFrame) -> DataFrame:
    """Each scan's bills: the service costs of every account on the scan's ``as_of`` day."""
    return scan_rows.join(costs, "as_of").select("scan_id", "account_id", "service", "amount")


def allocate_costs(aws: DataFrame, bills: DataFrame, service_types: DataFrame) -> DataFrame:
    """AWS resources with ``estimate`` (the price) and ``monthly_cost`` replaced by billed shares.

    Each bill of a mapped service is split evenly over the account's resources
    of that type in the scan, every share rounded to cents on its exact binary
    value; resources without a bill keep their estimate.
    """
    counts = aws.groupBy("scan_id", F.col("project").alias("account_id"), "resource_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    # One row per type of an account: written, so that Spark knows its size and need not shuffle the resources to join it.
    shares = materialize(
        bills.join(service_types.select("service", "resource_type").distinct(), "service")
        .join(counts, ["scan_id", "account_id", "resource_type"])
        .groupBy("scan_id", "account_id", "resource_type")
        .agg(F.sum(round_cents(F.col("amount") / F.col("n"))).alias("__share")),
        "cost-shares",
    )
    joined = aws.join(
        shares.withColumnRenamed("account_id", "project"), ["scan_id", "project", "resource_type"], "left"
    )
    allocated = F.col("__share").isNotNull()
    return joined.select(
        *[c for c in aws.columns if c != "monthly_cost"],
        F.col("monthly_cost").alias("estimate"),
        F.when(allocated, F.col("__share")).otherwise(F.col("monthly_cost")).alias("monthly_cost"),
        allocated.alias("allocated"),
    )


def unallocated(aws: DataFrame, bills: DataFrame, service_types: DataFrame) -> DataFrame:
    """Bills that reach no resource: service without a type, or no resource of that type."""
    types = service_types.select("service", "resource_type").distinct()
    held = aws.select("scan_id", F.col("project").alias("account_id"), "resource_type").distinct()
    mapped = bills.join(types, "service", "left")
    has = mapped.join(held.withColumn("__held", F.lit(True)), ["scan_id", "account_id", "resource_type"], "left")
    open_bills = has.groupBy("scan_id", "account_id", "service").agg(
        F.max(F.col("resource_type").isNotNull()).alias("__mapped"),
        F.max(F.coalesce("__held", F.lit(False))).alias("__reached"),
        F.first("amount").alias("amount"),
    )
    return open_bills.where(~F.col("__reached")).select(
        "scan_id", "account_id", "service",
        F.when(F.col("__mapped"), F.lit("no_resources")).otherwise(F.lit("unmapped")).alias("reason"),
        "amount",
    )


def audited(gcp: DataFrame, aws_allocated: DataFrame, *keep: str) -> DataFrame:
    """GCP and AWS resources together, AWS with allocated costs; ``keep`` names columns to carry."""
    return gcp.select(*RESOURCE_COLUMNS, *keep).unionByName(aws_allocated.select(*RESOURCE_COLUMNS, *keep))


def tag_text(tags: Column) -> Column:
    """Canonical tag set text: pairs sorted by key (binary order) as ``k=v`` joined by ', '; NULL if none."""
    pairs = F.sort_array(F.map_entries(tags))
    joined = F.array_join(F.transform(pairs, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))), ", ")
    return F.when(F.size(tags) > 0, joined)


def _first_seen() -> Column:
    """Earliest listing position (ordinal, then item) as one number, which Spark aggregates without sorting the rows."""
    ordinal = F.coalesce(F.col("scan_ordinal"), F.lit(-(2**63))).cast("decimal(19,0)")
    return F.min(ordinal * F.lit(2**32).cast("decimal(10,0)") + F.col("item_index"))


def _project_places(resources: DataFrame) -> DataFrame:
    """Each project's place in the overall order: scan, provider (gcp first), org and project by first sighting."""
    firsts = resources.groupBy("scan_id", "provider", "org", "project").agg(_first_seen().alias("__project_first"))
    # An org is first seen where its first-seen project is: a roll-up of the small per-project table.
    org = Window.partitionBy("scan_id", "provider", "org")
    placed = firsts.withColumn("__org_first", F.min("__project_first").over(org)).orderBy(
        "scan_id",
        F.when(F.col("provider") == "gcp", 0).when(F.col("provider") == "aws", 1).otherwise(2),
        "provider", "__org_first", "__project_first",
    ).withColumn("__place", F.monotonically_increasing_id())
    # Projects that cannot be told apart by first sighting share a place.
    same = Window.partitionBy("scan_id", "provider", "__org_first", "__project_first")
    return materialize(
        placed.select("scan_id", "provider", "org", "project", F.min("__place").over(same).alias("__place")), "project-places"
    )


def _review_order(resources: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Resources with the place of their project, and their order: scan, provider (gcp first), org and
    project by first sighting, tag group (untagged last), type, then listing position."""
    if "tag_group" not in resources.columns:
        resources = resources.withColumn("tag_group", tag_text(F.col("tags")))
    # One number per project stands for the scan and four more sort keys.
    placed = resources.join(_project_places(resources), ["scan_id", "provider", "org", "project"])
    return placed, [F.col("__place"), F.col("tag_group").asc_nulls_last(), F.col("resource_type"), F.col("scan_ordinal"), F.col("item_index")]


def numbered(resources: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Each scan's resources numbered 1..N in review order. ``keep`` names the columns to return, else all."""
    placed, order = _review_order(resources)
    return number_within(placed, ["scan_id"], order, keep=keep or [c for c in placed.columns if c != "__place"])


def ranked(resources: DataFrame) -> DataFrame:
    """What an export needs of all resources, in review order, for ``numbering.with_numbers``."""
    placed, order = _review_order(resources)
    return ranked_rows(placed, ["scan_id"], order, EXPORT_COLUMNS)


EXPORT_COLUMNS = [c for c in RESOURCE_COLUMNS if c not in ("scan_ordinal", "item_index")]


def export_rows(numbered_rows: DataFrame) -> DataFrame:
    """The numbered inventory with every resource field and a display cost label."""
    return numbered_rows.select(
        "scan_id", "number", "provider", "org", "project", "resource_type", "resource_id", "name",
        "location", "tags", "monthly_cost", "status", "details", cost_label("monthly_cost").alias("cost_label"),
    )


def _cost() -> Column:
    return F.sum(F.coalesce("monthly_cost", F.lit(0.0))).alias("cost")


#: Costs are summed as decimals, so that amounts that cancel give exactly 0.
EXACT_COST = "decimal(38,12)"


def cost_changes(resources: DataFrame, scan_rows: DataFrame) -> DataFrame:
    """Each project's cost against the scan before, split into resources added, removed and repriced.

    Scans follow each other by first listing, then id. A resource is a (provider,
    project, resource_id); its rows in a scan are summed first. Every such sum then
    counts once as the current and once as the previous cost, so nothing is joined
    with itself.
    """
    order = Window.orderBy("first_at", "scan_id")  # one row per scan
    scans_ = scan_rows.select("scan_id", F.lead("scan_id").over(order).alias("next"), F.lag("scan_id").over(order).isNotNull().alias("compared"))
    key = ["provider", "project", "resource_id"]
    costs = resources.groupBy("scan_id", *key).agg(F.sum(F.coalesce("monthly_cost", F.lit(0.0)).cast(EXACT_COST)).alias("cost"))
    none = F.lit(None).cast("decimal(38,12)")
    sides = F.array(
        F.struct(F.when(F.col("compared"), F.col("scan_id")).alias("scan"), F.col("cost").alias("current"), none.alias("previous")),
        F.struct(F.col("next").alias("scan"), none.alias("current"), F.col("cost").alias("previous")),
    )
    both = costs.withColumn("cost", F.col("cost").cast(EXACT_COST)).join(scans_, "scan_id").select(*key, F.explode(sides).alias("side"))
    per_resource = both.where("side.scan is not null").groupBy(F.col("side.scan").alias("scan_id"), *key).agg(
        F.max("side.current").alias("current"), F.max("side.previous").alias("previous")
    )
    now, before = F.col("current"), F.col("previous")
    total = lambda c, name: F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(name)
    return per_resource.groupBy("scan_id", "provider", "project").agg(
        total(before, "previous_cost"),
        total(F.when(before.isNull(), now), "added_cost"),
        total(F.when(now.isNull(), before), "removed_cost"),
        total(now - before, "repriced_cost"),
        total(now, "current_cost"),
    )


def allocated_by_tag_group(aws_allocated: DataFrame) -> DataFrame:
    """Billed cost of the resources that got a share of a bill, per tag set within a project."""
    return aws_allocated.where("allocated").groupBy("scan_id", "org", "project", tag_text(F.col("tags")).alias("tag_group")).agg(
        F.count(F.lit(1)).alias("resources"), F.sum(F.col("monthly_cost").cast(EXACT_COST)).cast("double").alias("billed_cost")
    )


def project_totals(resources: DataFrame) -> DataFrame:
    return resources.groupBy("scan_id", "provider", "org", "project").agg(
        F.count(F.lit(1)).alias("resources"), _cost()
    )


def tag_group_totals(resources: DataFrame) -> DataFrame:
    return resources.groupBy(
        "scan_id", "provider", "org", "project", tag_text(F.col("tags")).alias("tag_group")
    ).agg(F.count(F.lit(1)).alias("resources"), _cost())


def cost_by_location(resources: DataFrame) -> DataFrame:
    return resources.groupBy("scan_id", "provider", "location").agg(F.count(F.lit(1)).alias("resources"), _cost())


def cost_summary(resources: DataFrame) -> DataFrame:
    """Per scan: one row per (PROVIDER, project), sorted, then a closing TOTAL row."""
    rows = resources.groupBy("scan_id", F.upper("provider").alias("provider"), "project").agg(
        F.count(F.lit(1)).alias("resources"), _cost()
    )
    total = rows.groupBy("scan_id").agg(F.sum("cost").alias("cost")).select(
        "scan_id", F.lit("TOTAL").alias("provider"), F.lit("").alias("project"),
        F.lit(None).cast("bigint").alias("resources"), "cost", F.lit(1).alias("__last"),
    )
    both = rows.withColumn("__last", F.lit(0)).unionByName(total)
    w = Window.partitionBy("scan_id").orderBy("__last", "provider", "project")
    return both.select(
        "scan_id", F.row_number().over(w).cast("bigint").alias("sort_order"), "provider", "project", "resources", "cost"
    )


def untagged(resources: DataFrame) -> DataFrame:
    bare = F.size("tags") == 0
    return resources.groupBy("scan_id", "provider", "project").agg(
        F.count(F.lit(1)).alias("resources"),
        F.count_if(bare).alias("untagged"),
        F.sum(F.when(bare, F.coalesce("monthly_cost", F.lit(0.0))).otherwise(F.lit(0.0))).alias("untagged_cost"),
    ).withColumn("untagged_share", F.col("untagged") / F.col("resources"))


def idle_costs(resources: DataFrame) -> DataFrame:
    return resources.where(F.col("status").isin(*IDLE_STATUSES) & (F.col("monthly_cost") > 0)).select(
        "scan_id", "scan_ordinal", "item_index", "provider", "project", "resource_type", "resource_id", "status",
        "monthly_cost",
    )


def tag_key_coverage(resources: DataFrame) -> DataFrame:
    """Share of each project's resources with each tag key. A resource counts once per key and once under no key."""
    keys = F.concat(F.array(F.lit(None).cast("string")), F.map_keys("tags"))
    counts = resources.select("scan_id", "provider", "project", F.explode(keys).alias("tag_key")).groupBy(
        "scan_id", "provider", "project", "tag_key"
    ).agg(F.count(F.lit(1)).alias("with_key"))
    project = Window.partitionBy("scan_id", "provider", "project")
    return counts.withColumn("resources", F.max(F.when(F.col("tag_key").isNull(), F.col("with_key"))).over(project)).where(
        F.col("tag_key").isNotNull()
    ).withColumn("coverage", F.col("with_key") / F.col("resources"))


# Number ranges picked for the savings report (inclusive).
SELECTED_RANGES = ((1, 50), (101, 150))


def selection_savings(numbered_rows: DataFrame) -> DataFrame:
    chosen = None
    for lo, hi in SELECTED_RANGES:
        cond = F.col("number").between(lo, hi)
        chosen = cond if chosen is None else chosen | cond
    return numbered_rows.groupBy("scan_id").agg(
        F.count_if(chosen).alias("selected"),
        F.sum(F.when(chosen, F.coalesce("monthly_cost", F.lit(0.0))).otherwise(F.lit(0.0))).alias("monthly_savings"),
    )


def scan_diff(resources: DataFrame, scan_rows: DataFrame) -> DataFrame:
    """Resource ids added and removed between each scan and the one before it."""
    ids = materialize(
        resources.groupBy("scan_id", "resource_id").agg(
            F.min(F.struct("scan_ordinal", "item_index", "provider", "project", "resource_type")).alias("__r")
        ),
        "scan-resources",
    )
    order = Window.orderBy("first_at", "scan_id")
    pairs = scan_rows.select(F.col("scan_id"), F.lag("scan_id").over(order).alias("prev_scan")).where(
        F.col("prev_scan").isNotNull()
    )
    cur = ids.join(pairs, "scan_id")
    added = cur.join(
        ids.select(F.col("scan_id").alias("prev_scan"), "resource_id"), ["prev_scan", "resource_id"], "left_anti"
    ).select("scan_id", F.lit("added").alias("change"), "resource_id", "__r")
    prev = ids.withColumnRenamed("scan_id", "prev_scan").join(pairs, "prev_scan")
    removed = prev.join(ids.select("scan_id", "resource_id"), ["scan_id", "resource_id"], "left_anti").select(
        "scan_id", F.lit("removed").alias("change"), "resource_id", "__r"
    )
    return added.unionByName(removed).select(
        "scan_id", "change", "resource_id",
        F.col("__r.provider").alias("provider"), F.col("__r.project").alias("project"),
        F.col("__r.resource_type").alias("resource_type"),
    )
