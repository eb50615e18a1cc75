"""Cloud inventory jobs against a plain-Python model of the same rules.

The model walks listings one by one with the ``json`` module, the way an
operator's script would; the Spark plans must give the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import Row
from lakeloom.plans import inventory as inv
from lakeloom.plans import inventory_reports as ir

UTC = dt.timezone.utc


# ---------------------------------------------------------------- the model

def model_items(listings):
    out = []
    for r in listings:
        try:
            doc = json.loads(r["payload"])
        except (TypeError, ValueError):
            continue
        if isinstance(doc, dict):
            arr = next((doc[k] for k in ("datasets", "items") if isinstance(doc.get(k), list)), None)
            elems = arr if arr is not None else ([] if "error" in doc else [doc])
        elif isinstance(doc, list):
            elems = doc
        elif isinstance(doc, str):
            elems = [doc]
        else:
            elems = []
        for i, e in enumerate(elems):
            if isinstance(e, (dict, list, str)):
                out.append({**r, "item_index": i, "item": e})
    return out


def _get(obj, path):
    for part in path:
        if not isinstance(obj, dict) or part not in obj:
            return None
        obj = obj[part]
    return obj


def _text(v):
    if isinstance(v, str):
        return v
    if v is True:
        return "True"
    return json.dumps(v, separators=(",", ":"))


def _present(v):
    return bool(v) if not isinstance(v, (int, float)) or isinstance(v, bool) else v != 0


def _ptext(v, default):
    return _text(v) if _present(v) else default


GCP = {
    "Compute Instance": (["name"], ["zone"], ["status"], ["machineType"]),
    "GKE Cluster": (["name"], ["location"], ["status"], ["currentNodeCount"]),
    "Cloud SQL Instance": (["name"], ["region"], ["state"], ["databaseVersion"]),
    "Composer Environment": (["name"], ["location"], ["state"], None),
    "Cloud Function": (["name"], ["region"], ["status"], ["runtime"]),
    "Cloud Run Service": (["metadata", "name"], ["metadata", "labels", "serving.example.com/location"], None, None),
    "BigQuery Dataset": (["datasetReference", "datasetId"], ["location"], None, None),
    "GCS Bucket": (["name"], ["location"], None, ["storageClass"]),
}
AWS = {
    "EC2 Instance": (["InstanceId"], ["State", "Name"], ["InstanceType"]),
    "RDS Instance": (["DBInstanceIdentifier"], ["DBInstanceStatus"], ["DBInstanceClass"]),
    "ECS Cluster": (["clusterName"], ["status"], ["registeredContainerInstancesCount"]),
    "Lambda Function": (["FunctionName"], ["State"], ["Runtime"]),
    "RDS Cluster": (["DBClusterIdentifier"], ["Status"], ["Engine"]),
    "ElastiCache Cluster": (["CacheClusterId"], ["CacheClusterStatus"], ["CacheNodeType"]),
    "S3 Bucket": (["Name"], None, None),
    "EKS Cluster": (None, None, None),
    "DynamoDB Table": (None, None, None),
}


def _prices(prices):
    return {(p["provider"], p["resource_type"], p["size"]): p["monthly_cost"] for p in prices}


def model_gcp(items, prices):
    price = _prices(prices)
    out = []
    for it in items:
        if it["provider"] != "gcp":
            continue
        paths = GCP.get(it["resource_type"], (None,) * 4)
        val = [(_get(it["item"], p) if p else None) for p in paths]
        name = _ptext(val[0], "")
        tags = {}
        for p in (["labels"], ["metadata", "labels"], ["resourceLabels"]):
            m = _get(it["item"], p)
            if isinstance(m, dict) and m:
                tags = {k: (None if v is None else _text(v)) for k, v in m.items()}
                break
        cost = price.get(("gcp", it["resource_type"], None)) if it["has_billing"] else 0.0
        out.append({
            "scan_id": it["scan_id"], "scan_ordinal": it["scan_ordinal"], "item_index": it["item_index"],
            "provider": "gcp", "org": it["org"] or "No Organization", "project": it["project"],
            "resource_type": it["resource_type"], "resource_id": f"{it['project']}/{it['resource_type']}/{name}",
            "name": name, "location": _ptext(val[1], "global").split("/")[-1], "tags": tags,
            "monthly_cost": cost, "status": _ptext(val[2], "ACTIVE").upper(),
            "details": _ptext(val[3], "").split("/")[-1],
        })
    return out


def model_aws(items, prices):
    price = _prices(prices)
    rows = []
    for it in items:
        if it["provider"] != "aws":
            continue
        rtype, item = it["resource_type"], it["item"]
        paths = AWS.get(rtype, (None,) * 3)
        if isinstance(item, str):
            rid, item = item, {}
        elif paths[0] is None:
            rid = json.dumps(item, separators=(",", ":"))
        else:
            rid = _ptext(_get(item, paths[0]), "")
        tags = {}
        lst = item.get("Tags") if isinstance(item, dict) and "Tags" in item else (item.get("TagList") if isinstance(item, dict) else None)
        if isinstance(lst, list):
            for t in lst:
                if not isinstance(t, dict):
                    continue
                k = t["Key"] if "Key" in t else t.get("key")
                v = t["Value"] if "Value" in t else t.get("value")
                if _present(k):
                    tags[_text(k)] = "" if v is None else _text(v)
        status = _ptext(_get(item, paths[1]) if paths[1] else None, "ACTIVE").upper()
        details = _ptext(_get(item, paths[2]) if paths[2] else None, "")
        cost = price.get(("aws", rtype, details), price.get(("aws", rtype, None)))
        rows.append({
            "scan_id": it["scan_id"], "scan_ordinal": it["scan_ordinal"], "item_index": it["item_index"],
            "provider": "aws", "org": it["org"] or "No Organization", "project": it["project"],
            "resource_type": rtype, "resource_id": f"{it['project']}/{it['region'] or ''}/{rtype}/{rid}",
            "name": tags.get("Name", tags.get("name", rid)),
            "location": "global" if rtype == "S3 Bucket" else it["region"], "tags": tags,
            "monthly_cost": cost, "status": status, "details": details, "_rid": rid,
        })
    first = {}
    for r in rows:
        if r["resource_type"] == "S3 Bucket":
            k = (r["scan_id"], r["project"], r["_rid"])
            first[k] = min(first.get(k, r["scan_ordinal"]), r["scan_ordinal"])
    kept = [
        r for r in rows
        if r["resource_type"] != "S3 Bucket" or first[(r["scan_id"], r["project"], r["_rid"])] == r["scan_ordinal"]
    ]
    for r in kept:
        del r["_rid"]
    return kept


def _dec(text):
    try:
        d = Decimal(text.strip())
    except (InvalidOperation, AttributeError):
        return None
    return d if d.is_finite() else None


def model_service_costs(exports):
    newest = {}
    for e in exports:
        k = (e["account_id"], e["as_of"])
        if k not in newest or (e["exported_at"], e["export_id"]) > (newest[k]["exported_at"], newest[k]["export_id"]):
            newest[k] = e
    sums = defaultdict(Decimal)
    seen = set()
    for (acct, as_of), e in newest.items():
        for p in e["results"] or []:
            start = dt.date.fromisoformat(p["TimePeriod"]["Start"])
            if start < as_of - dt.timedelta(days=30):
                continue
            for g in p["Groups"] or []:
                amt = _dec(g["Metrics"]["BlendedCost"]["Amount"])
                if g["Keys"] and amt is not None:
                    sums[(acct, as_of, g["Keys"][0])] += amt
                    seen.add((acct, as_of, g["Keys"][0]))
    return {k: float(sums[k]) for k in seen}


def model_allocation(aws, listings, costs, service_types):
    first = {}
    for r in listings:
        first[r["scan_id"]] = min(first.get(r["scan_id"], r["scanned_at"]), r["scanned_at"])
    as_of = {s: t.astimezone(UTC).date() for s, t in first.items()}
    stype = {s["service"]: s["resource_type"] for s in service_types}
    n = defaultdict(int)
    for r in aws:
        n[(r["scan_id"], r["project"], r["resource_type"])] += 1
    share = defaultdict(float)
    for scan, day in as_of.items():
        for (acct, d, service), amount in costs.items():
            t = stype.get(service)
            if d == day and t and n[(scan, acct, t)] > 0:
                share[(scan, acct, t)] += round(amount / n[(scan, acct, t)], 2)
    out = []
    for r in aws:
        k = (r["scan_id"], r["project"], r["resource_type"])
        out.append({**r, "estimate": r["monthly_cost"], "monthly_cost": share.get(k, r["monthly_cost"]), "allocated": k in share})
    return out


def model_numbering(resources):
    by_scan = defaultdict(list)
    for r in resources:
        by_scan[r["scan_id"]].append(r)
    out = {}
    for scan, rows in by_scan.items():
        org_first, proj_first = {}, {}
        for r in rows:
            pos = (r["scan_ordinal"], r["item_index"])
            ok = (r["provider"], r["org"])
            org_first[ok] = min(org_first.get(ok, pos), pos)
            pk = ok + (r["project"],)
            proj_first[pk] = min(proj_first.get(pk, pos), pos)

        def key(r):
            tag = ", ".join(f"{k}={v}" for k, v in sorted(r["tags"].items(), key=lambda kv: kv[0].encode()))
            return (
                {"gcp": 0, "aws": 1}.get(r["provider"], 2), r["provider"],
                org_first[(r["provider"], r["org"])], proj_first[(r["provider"], r["org"], r["project"])],
                0 if r["tags"] else 1, tag.encode(), r["resource_type"], r["scan_ordinal"], r["item_index"],
            )

        for i, r in enumerate(sorted(rows, key=key), start=1):
            out[(scan, i)] = (r["scan_ordinal"], r["item_index"], r["resource_id"])
    return out


# ---------------------------------------------------------------- inputs

def _listing(ordinal, scan, provider, rtype, payload, project="p1", region=None, org="o1", billing=True, minute=0):
    return Row(
        scan_ordinal=ordinal, scan_id=scan,
        scanned_at=dt.datetime(2024, 6, 3, 23, 50 + minute, tzinfo=UTC),
        provider=provider, org=org, project=project, region=region, resource_type=rtype,
        has_billing=billing if provider == "gcp" else None, payload=payload,
    )


def odd_listings():
    """Listings of every shape the parser must handle, including failed and malformed ones."""
    vm = {"name": "vm-1", "zone": "https://x/zones/z-a", "status": "running", "machineType": "https://x/t/n1",
          "labels": {"b": "2", "a-b": "1", "a": "3"}}
    return [
        _listing(0, "s1", "gcp", "Compute Instance", json.dumps({"items": [vm, None, 3, {"name": "vm-2"}]})),
        _listing(1, "s1", "gcp", "BigQuery Dataset", json.dumps({"datasets": [{"datasetReference": {"datasetId": "d1"}, "location": "EU"}]})),
        _listing(2, "s1", "gcp", "Cloud Function", json.dumps({"error": {"code": 403}})),
        _listing(3, "s1", "gcp", "GKE Cluster", "ERROR: (listing) permission denied"),  # made up failure text
        _listing(4, "s1", "gcp", "GCS Bucket", ""),
        _listing(5, "s1", "gcp", "GCS Bucket", "[]"),
        _listing(6, "s1", "gcp", "Cloud Run Service", json.dumps(
            {"metadata": {"name": "run-1", "labels": {"serving.example.com/location": "r-1"}}}), org=None),
        _listing(7, "s1", "gcp", "GKE Cluster", json.dumps([{"name": "k1", "currentNodeCount": 0, "resourceLabels": {"x": 1}}]), billing=False),
        _listing(8, "s1", "aws", "EC2 Instance", json.dumps([{"InstanceId": "i-1", "InstanceType": "t.small", "State": {"Name": "stopped"},
                 "Tags": [{"Key": "Name", "Value": "web"}, {"Key": "", "Value": "x"}, {"key": "env", "value": "a"}, {"Key": "env", "Value": "b"}]}]),
                 project="111", region="r-east"),
        _listing(9, "s1", "aws", "S3 Bucket", json.dumps([{"Name": "bk"}, "bk2"]), project="111", region="r-east"),
        _listing(10, "s1", "aws", "S3 Bucket", json.dumps([{"Name": "bk"}]), project="111", region="r-west"),
        _listing(11, "s1", "aws", "DynamoDB Table", json.dumps(["t1", "t2", None]), project="111", region="r-east"),
        _listing(12, "s1", "aws", "ECS Cluster", json.dumps({"clusterName": "c1", "status": "ACTIVE", "registeredContainerInstancesCount": 3,
                 "TagList": [{"key": "team", "value": "ops"}]}), project="111", region="r-east"),
        _listing(13, "s1", "aws", "EC2 Instance", "null", project="111", region="r-east"),
        _listing(14, "s2", "aws", "EC2 Instance", json.dumps({"InstanceId": "i-2", "InstanceType": "t.big"}), project="111", region="r-east", minute=5),
        _listing(15, "s2", "aws", "Lambda Function", json.dumps({"FunctionName": "f", "State": "Active"}), project="222", region="r-east", minute=5),
        _listing(16, "s1", "gcp", "Compute Instance", json.dumps({"a": 1, "a": 2, "name": "vm-3"}).replace('"a": 2', '"a": 2, "a": 5')),
    ]


PRICES = [
    Row(provider="gcp", resource_type="Compute Instance", size=None, monthly_cost=31.0),
    Row(provider="gcp", resource_type="Compute Instance", size=None, monthly_cost=31.0),
    Row(provider="gcp", resource_type="GKE Cluster", size=None, monthly_cost=80.0),
    Row(provider="aws", resource_type="EC2 Instance", size=None, monthly_cost=34.0),
    Row(provider="aws", resource_type="EC2 Instance", size="t.small", monthly_cost=8.0),
    Row(provider="aws", resource_type="ECS Cluster", size=None, monthly_cost=0.0),
]
SERVICE_TYPES = [Row(service="Compute", resource_type="EC2 Instance"), Row(service="Tables", resource_type="DynamoDB Table")]


def _group(service, amount):
    return {"Keys": [service] if service else [], "Metrics": {"BlendedCost": {"Amount": amount, "Unit": "USD"}}}


def odd_exports():
    """Cost exports with a superseded copy, an old period, credits, text that is not a number and a missing key."""
    def export(eid, at, periods):
        return {"export_id": eid, "account_id": "111", "as_of": dt.date(2024, 6, 3),
                "exported_at": dt.datetime(2024, 6, 3, at, tzinfo=UTC), "results": periods}
    recent = {"TimePeriod": {"Start": "2024-05-10", "End": "2024-06-01"}, "Estimated": False,
              "Groups": [_group("Compute", "2.675"), _group("Tables", "100"), _group("Tables", "-0.5"), _group("Other", "n/a"),
                         _group(None, "4"), _group("Support", "1.5")]}
    old = {"TimePeriod": {"Start": "2024-04-01", "End": "2024-05-01"}, "Estimated": True, "Groups": [_group("Compute", "99")]}
    return [
        export(0, 1, [{"TimePeriod": {"Start": "2024-05-10", "End": "2024-06-01"}, "Estimated": False, "Groups": [_group("Compute", "7")]}]),
        export(1, 2, [recent, old]),
        {**export(2, 3, []), "account_id": "333"},
    ]


EXPORT_SCHEMA = (
    "export_id bigint, account_id string, exported_at timestamp, as_of date, "
    "results array<struct<TimePeriod:struct<Start:string,End:string>,"
    "Groups:array<struct<Keys:array<string>,Metrics:struct<BlendedCost:struct<Amount:string,Unit:string>>>>,Estimated:boolean>>"
)
LISTING_SCHEMA = (
    "scan_ordinal bigint, scan_id string, scanned_at timestamp, provider string, org string, project string, "
    "region string, resource_type string, has_billing boolean, payload string"
)


@pytest.fixture(scope="module")
def odd(spark):
    listings = spark.createDataFrame(odd_listings(), LISTING_SCHEMA)
    prices = spark.createDataFrame(PRICES, "provider string, resource_type string, size string, monthly_cost double")
    exports = spark.createDataFrame(
        [(e["export_id"], e["account_id"], e["exported_at"], e["as_of"], e["results"]) for e in odd_exports()], EXPORT_SCHEMA
    )
    types = spark.createDataFrame(SERVICE_TYPES, "service string, resource_type string")
    return listings, prices, exports, types


def _dicts(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def _compare(spark_rows, model_rows, key, cols):
    got = {tuple(r[k] for k in key): r for r in spark_rows}
    want = {tuple(r[k] for k in key): r for r in model_rows}
    assert got.keys() == want.keys()
    for k, w in want.items():
        for c in cols:
            assert _same(got[k][c], w[c]), (k, c, got[k][c], w[c])


# ---------------------------------------------------------------- tests


def test_real_tables_match_model(spark, sf0001):
    listings_df = spark.read.parquet(os.path.join(sf0001, "inventory_listings.parquet"))
    listings = [r.asDict() for r in listings_df.collect()]
    prices = [r.asDict() for r in spark.read.parquet(os.path.join(sf0001, "resource_prices.parquet")).collect()]
    exports = [r.asDict(recursive=True) for r in spark.read.parquet(os.path.join(sf0001, "billing_exports.parquet")).collect()]
    types = [r.asDict() for r in spark.read.parquet(os.path.join(sf0001, "service_types.parquet")).collect()]
    items = model_items(listings)
    gcp = model_gcp(items, prices)
    aws = model_allocation(model_aws(items, prices), listings, model_service_costs(exports), types)
    resources = gcp + aws
    cols = ["resource_id", "name", "location", "tags", "monthly_cost", "status", "details"]
    _compare(_dicts(ir.gcp_inventory_normalize(spark, sf0001)), gcp, ["scan_ordinal", "item_index"], cols)
    _compare(_dicts(ir.aws_cost_allocation(spark, sf0001)), aws, ["scan_ordinal", "item_index"], ["estimate", "monthly_cost", "allocated"])
    numbers = model_numbering(resources)
    got = {(r["scan_id"], r["number"]): (r["scan_ordinal"], r["item_index"], r["resource_id"]) for r in _dicts(ir.resource_numbering(spark, sf0001))}
    assert got == numbers
    summary = _dicts(ir.cost_summary(spark, sf0001))
    totals = [r for r in summary if r["provider"] == "TOTAL"]
    for t in totals:
        rows = [r for r in summary if r["scan_id"] == t["scan_id"] and r["provider"] != "TOTAL"]
        assert t["sort_order"] == len(rows) + 1
        assert math.isclose(t["cost"], sum(r["cost"] for r in rows), rel_tol=1e-9)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_reports_read_written_resources(spark, odd, tmp_path):
    names = ("inventory_listings", "resource_prices", "billing_exports", "service_types")
    for df, name in zip(odd, names, strict=True):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    resources = ir._audit(spark, str(tmp_path)).resources
    # No value is taken from a listed item again, however often a report reads the resources.
    assert "variant" not in _plan(resources).lower()
    numbers = _dicts(inv.numbered(resources, ["scan_id", "resource_id"]))
    assert all(r.keys() == {"scan_id", "resource_id", "number"} for r in numbers)
    assert sorted(r["number"] for r in numbers if r["scan_id"] == "s2") == [1, 2]
