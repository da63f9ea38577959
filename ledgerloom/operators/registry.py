"""Sequential replay of tenant registry requests, split into independent groups.

Updates, renames and upserts of tenants must be applied one by one, because
each request is checked against the registry as the earlier ones left it
(a name freed by one rename can be taken by the next).  Whether two requests
can interact is decided by the derived comment table name of the names they
involve (equal names, or names equal up to case, share it):

* a tenant is linked to the table-name keys of its name and of its stored
  table name;
* a request is linked to the keys of the names it reads or writes, to the
  tenant it addresses by id, and to the tenant it may create, whose id is the
  request's own.

Connected components of that graph are independent, so Spark replays each
component on its own, many in a task, in (ts, request_id) order.
Name keys (lower case, derived table names) are computed by Spark before the
replay, so the replay compares precomputed texts only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import derived_table_name
from ledgerloom.operators.components import connected_components
from ledgerloom.sources.sinks import materialize

TENANT_ACTIONS = ("register_client", "update_client", "rename_client", "upsert_client", "delete_client")

_ROW_SCHEMA = (
    "kind string, component string, request_id string, ts timestamp, action string, "
    "client_id string, client_name string, dataset string, comments_table_name string, status string, "
    "created_at timestamp, updated_at timestamp, outcome string, valid_to_ts timestamp, valid_to_id string"
)


def _blank(v) -> bool:
    return v is None or (isinstance(v, float) and pd.isna(v)) or v == ""


def _val(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT else v


class _Tenants(dict):
    """Tenants by id, also found by their names, so that no request looks at every tenant."""

    NAMES = ("client_name", "name_lower", "comments_table_name")

    def __init__(self):
        super().__init__()
        self._ids = defaultdict(dict)

    def put(self, cid: str, **values) -> None:
        """Add a tenant, or change some values of one."""
        old = self.get(cid)
        for field in self.NAMES:
            if field in values and (old is None or old[field] != values[field]):
                if old is not None:
                    del self._ids[field, old[field]][cid]
                self._ids[field, values[field]][cid] = True
        self[cid] = {**(old or {}), **values}

    def drop(self, cid: str) -> None:
        old = self.pop(cid)
        for field in self.NAMES:
            del self._ids[field, old[field]][cid]

    def named(self, field: str, value) -> list[str]:
        return list(self._ids.get((field, value), ()))


def _replay(component: str, rows: list[dict]) -> list[dict]:
    """Replay one component's requests, given in order; emit final tenants, outcomes and name history."""
    tenants = _Tenants()
    for r in (r for r in rows if r["kind"] == "tenant"):
        tenants.put(
            r["client_id"],
            client_name=r["client_name"],
            name_lower=r["name_lower"],
            name_key=r["name_key"],
            dataset=_val(r["dataset"]),
            comments_table_name=r["comments_table_name"],
            status=_val(r["status"]),
            created_at=_val(r["created_at"]),
            updated_at=_val(r["updated_at"]),
            since=(None, None),
        )
    out: list[dict] = []

    def history(cid: str, until_ts, until_id) -> None:
        t = tenants[cid]
        out.append(
            {
                "kind": "history",
                "client_id": cid,
                "client_name": t["client_name"],
                "ts": t["since"][0],
                "request_id": t["since"][1],
                "valid_to_ts": until_ts,
                "valid_to_id": until_id,
            }
        )

    def taken(field: str, value, exclude: str | None = None) -> bool:
        return any(cid != exclude for cid in tenants.named(field, value))

    for r in (r for r in rows if r["kind"] == "request"):
        action, ts, rid = r["action"], r["ts"], r["request_id"]
        name, dataset, new_name = _val(r["client_name"]), _val(r["dataset"]), _val(r["new_name"])
        outcome = None
        if action == "register_client":
            if _blank(name) or _blank(dataset):
                outcome = "missing_field"
            elif taken("client_name", name) or taken("comments_table_name", r["name_key"]):
                outcome = "duplicate"
            else:
                tenants.put(
                    rid,
                    client_name=name,
                    name_lower=r["name_lower"],
                    name_key=r["name_key"],
                    dataset=dataset,
                    comments_table_name=r["name_key"],
                    status=None,
                    created_at=ts,
                    updated_at=ts,
                    since=(ts, rid),
                )
                outcome = "created"
        elif action == "update_client":
            cid = _val(r["client_id"])
            if _blank(name) or _blank(dataset):
                outcome = "missing_field"
            elif cid not in tenants:
                outcome = "not_found"
            elif taken("client_name", name, cid) or taken("comments_table_name", r["name_key"], cid):
                outcome = "duplicate"
            else:
                if tenants[cid]["client_name"] != name:
                    history(cid, ts, rid)
                    tenants.put(cid, since=(ts, rid))
                tenants.put(
                    cid,
                    client_name=name,
                    name_lower=r["name_lower"],
                    name_key=r["name_key"],
                    dataset=dataset,
                    comments_table_name=r["name_key"],
                    updated_at=ts,
                )
                outcome = "updated"
        elif action == "rename_client":
            targets = tenants.named("name_lower", r["name_lower"]) if name is not None else []
            if _blank(new_name):
                outcome = "missing_field"
            elif not targets:
                outcome = "not_found"
            elif len(targets) > 1 or taken("client_name", new_name, targets[0]):
                outcome = "duplicate"
            else:
                cid = targets[0]
                if tenants[cid]["client_name"] != new_name:
                    history(cid, ts, rid)
                    tenants.put(cid, since=(ts, rid))
                tenants.put(cid, client_name=new_name, name_lower=r["new_lower"], name_key=r["new_key"], updated_at=ts)
                outcome = "renamed"
        elif action == "upsert_client":
            if _blank(name) or _blank(dataset):
                outcome = "missing_field"
            else:
                match = next(iter(tenants.named("client_name", name)), None)
                if taken("comments_table_name", r["name_key"], match):
                    outcome = "duplicate"
                elif match is not None:
                    tenants.put(match, dataset=dataset, comments_table_name=r["name_key"], updated_at=ts)
                    outcome = "updated"
                else:
                    tenants.put(
                        rid,
                        client_name=name,
                        name_lower=r["name_lower"],
                        name_key=r["name_key"],
                        dataset=dataset,
                        comments_table_name=r["name_key"],
                        status=None,
                        created_at=ts,
                        updated_at=ts,
                        since=(ts, rid),
                    )
                    outcome = "created"
        elif action == "delete_client":
            cid = _val(r["client_id"])
            if cid in tenants:
                history(cid, ts, rid)
                tenants.drop(cid)
                outcome = "deleted"
            else:
                outcome = "not_found"
        out.append({"kind": "outcome", "request_id": rid, "ts": ts, "action": action, "outcome": outcome,
                    "client_id": _val(r["client_id"])})
    for cid, t in tenants.items():
        history(cid, None, None)
        out.append(
            {
                "kind": "tenant",
                "client_id": cid,
                "client_name": t["client_name"],
                "dataset": t["dataset"],
                "comments_table_name": t["comments_table_name"],
                "status": t["status"],
                "created_at": t["created_at"],
                "updated_at": t["updated_at"],
            }
        )
    return [{"component": component, **row} for row in out]


def _request_rows(requests: DataFrame, actions: Sequence[str]) -> DataFrame:
    reqs = requests.filter(F.col("action").isin(*actions))
    return reqs.select(
        "request_id",
        "ts",
        "action",
        "client_id",
        "client_name",
        "new_name",
        "dataset",
        F.lower("client_name").alias("name_lower"),
        derived_table_name("client_name").alias("name_key"),
        F.lower("new_name").alias("new_lower"),
        derived_table_name("new_name").alias("new_key"),
    )


def _edges(tenants: DataFrame, reqs: DataFrame) -> DataFrame:
    t = tenants.select(F.concat(F.lit("t:"), "client_id").alias("src"), "client_name", "comments_table_name")
    tenant_edges = t.select("src", F.concat(F.lit("k:"), derived_table_name("client_name")).alias("dst")).unionByName(
        t.select("src", F.concat(F.lit("k:"), "comments_table_name").alias("dst"))
    )
    r = reqs.select(F.concat(F.lit("r:"), "request_id").alias("src"), "request_id", "action", "client_id", "name_key", "new_key")
    creating = r.filter(F.col("action").isin("register_client", "upsert_client"))
    request_edges = (
        r.select("src", F.concat(F.lit("k:"), "name_key").alias("dst"))
        .unionByName(r.select("src", F.concat(F.lit("k:"), "new_key").alias("dst")))
        .unionByName(r.select("src", F.concat(F.lit("t:"), "client_id").alias("dst")))
        .unionByName(creating.select("src", F.concat(F.lit("t:"), "request_id").alias("dst")))
        .unionByName(r.select("src", F.col("src").alias("dst")))
    )
    return tenant_edges.unionByName(request_edges).filter(F.col("dst").isNotNull())
