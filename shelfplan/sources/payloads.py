"""Ingest request bodies: JSON lists (or single objects) of input rows.

A body is JSON text holding a list of objects, or one object. Nested lead
time and cap requests carry their children under ``data_merge``, as a list
or as one object. The helpers here turn bodies into one row per object
with an explicit schema; every field is first read as text and then cast,
so a number sent as a string and a number sent as a number type alike.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_objects(js: Column) -> Column:
    """Array of the object texts of a JSON list, or a one-element array for an object."""
    t = F.trim(js)
    return (F.when(t.startswith("["), F.from_json(t, "array<string>"))
            .when(t.startswith("{"), F.array(t)))


def batch_time(update_date: Column, received_at: Column) -> Column:
    """Batch time of a request: its ``update_date`` text, else the time it was received."""
    parsed = F.try_to_timestamp(F.trim(update_date), F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.coalesce(parsed.cast("timestamp_ntz"), received_at.cast("timestamp_ntz"))


def _text_schema(schema: str) -> tuple[str, list[tuple[str, str]]]:
    fields = []
    for part in re.split(r",\s*(?=[A-Za-z_]\w*\s)", schema.strip()):
        name, dtype = part.strip().split(None, 1)
        fields.append((name, dtype.strip()))
    return "struct<" + ",".join(f"{n}:string" for n, _ in fields) + ">", fields


def typed_fields(obj: Column, schema: str) -> list[Column]:
    """Fields of one JSON object text, read as text then cast to the declared types."""
    text_schema, fields = _text_schema(schema)
    s = F.from_json(obj, text_schema)
    out = []
    for name, dtype in fields:
        v = s[name]
        out.append((v if dtype == "string" else F.trim(v).try_cast(dtype)).alias(name))
    return out


def payload_items(payloads: DataFrame, schema: str) -> DataFrame:
    """One row per item of each body, with request columns, item position and typed fields."""
    e = payloads.select(
        "payload_id", "target", "action", "received_at",
        batch_time(F.col("update_date"), F.col("received_at")).alias("batch_time"),
        F.posexplode(json_objects(F.col("body"))).alias("item_pos", "_obj"))
    return e.select("payload_id", "target", "action", "received_at", "batch_time", "item_pos", "_obj",
                    *typed_fields(F.col("_obj"), schema)).drop("_obj")


DC_FIELDS = "dc_code string, dc_name string"
RDC_FIELDS = "rdc_code string, rdc_name string, lead_time_rdc smallint, inventory_cap_value_rdc decimal(24,8)"
FC_FIELDS = "franchise_code string, franchise_name string, lead_time_fc smallint, inventory_cap_value_fc decimal(24,8)"


def nested_items(payloads: DataFrame) -> DataFrame:
    """Flatten central > regional > shop bodies into one row per shop object.

    Each level is one ``posexplode``; parents without children drop out, and
    an object child counts as a one-element list.
    """
    lvl1 = payloads.select(
        "payload_id", "target", "action", "received_at",
        batch_time(F.col("update_date"), F.col("received_at")).alias("batch_time"),
        F.posexplode(json_objects(F.col("body"))).alias("p1", "o1"))
    lvl1 = lvl1.select("*", *typed_fields(F.col("o1"), DC_FIELDS),
                       F.get_json_object("o1", "$.data_merge").alias("c1"))
    lvl2 = lvl1.select("*", F.posexplode(json_objects(F.col("c1"))).alias("p2", "o2"))
    lvl2 = lvl2.select("*", *typed_fields(F.col("o2"), RDC_FIELDS),
                       F.get_json_object("o2", "$.data_merge").alias("c2"))
    lvl3 = lvl2.select("*", F.posexplode(json_objects(F.col("c2"))).alias("p3", "o3"))
    lvl3 = lvl3.select("*", *typed_fields(F.col("o3"), FC_FIELDS))
    return lvl3.drop("o1", "o2", "o3", "c1", "c2")
