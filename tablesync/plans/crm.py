"""CRM objects API: landed records to current objects, history and typed views.

Records of four object types (contacts, companies, deals, tickets) land as
JSON, several versions per id, late and replayed.  Records read from the
archived listing, or carrying ``archived: true``, are deletes.  The property
catalog lists, per object type, the property names and their types; only
catalogued, non-archived names are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions import coerce as C
from tablesync.operators import changes, cursors
from tablesync.sources import landing

# The association target whose ids each object type carries.
ASSOCIATION_TARGET = {"contacts": "companies", "deals": "contacts", "tickets": "contacts"}

OBJECT_COLUMNS = ("object_type", "id", "created_at", "updated_at", "properties", "associated_ids")


def catalog_names(properties: DataFrame) -> DataFrame:
    """Catalogued, non-archived property names per object type (one row per
    object type, so it stays small however many records there are)."""
    return (properties.filter(~F.col("archived"))
            .groupBy("object_type").agg(F.array_sort(F.collect_set("name")).alias("_names")))


def _association_ids_sql(variant: str, object_type: str) -> str:
    """Ids of the record's association target, in record order.

    The entry may be ``{results: [{id}, ...]}``, a list of ids, or a list of
    objects; an entry without an id gives ``''``; no associations give an
    empty array, as does an object type without a target.
    """
    targets = ", ".join(f"'{k}', '{t}'" for k, t in ASSOCIATION_TARGET.items())
    target = f"map({targets})[{object_type}]"
    entry = f"try_variant_get({variant}, '$.associations', 'map<string,variant>')[{target}]"
    results = f"coalesce(try_variant_get({entry}, '$.results', 'array<variant>'), try_variant_get({entry}, '$', 'array<variant>'))"
    one = (f"coalesce(CASE WHEN {C.kind_sql('e')} = 'object' THEN {C.json_text_sql("variant_get(e, '$.id')")} "
           f"ELSE {C.json_text_sql('e')} END, '')")
    return (f"CASE WHEN {target} IS NULL THEN CAST(array() AS ARRAY<STRING>) "
            f"ELSE coalesce(transform({results}, e -> {one}), CAST(array() AS ARRAY<STRING>)) END")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each record once; add its key, sequence, delete flag and payload.

    Rejects (not a JSON object, no non-empty text id) get ``reason``.
    """
    df = C.project_once(records, {"_v": C.parse_json(F.col("record"))})
    df = C.with_leaves(df, "_v", {"obj": "$", "id": "id", "archived": "archived", "archivedAt": "archivedAt",
                                  "updatedAt": "updatedAt", "createdAt": "createdAt"}, prefix="_")
    idt = C.get_text(*C.leaf("id", "_"))
    reason = (F.when(F.col("_v").isNull(), "unparseable").when(F.col("_obj__k") != "object", "not_an_object")
              .when(idt.isNull() | (idt == ""), "no_id"))
    archived = F.coalesce(C.as_boolean(*C.leaf("archived", "_")), F.lit(False))
    updated = C.iso_timestamp(C.json_text_sql(*C.leaf("updatedAt", "_")))
    archived_at = C.iso_timestamp(C.json_text_sql(*C.leaf("archivedAt", "_")))
    raw_props = F.from_json(C.strip_space(F.col("record")), "struct<properties: map<string,string>>")["properties"]
    return df.select(
        "record_id", "object_type", "from_archive", "fetched_at",
        reason.alias("reason"),
        idt.alias("id"),
        archived.alias("is_delete"),
        F.when(archived, F.coalesce(archived_at, updated)).otherwise(updated).alias("seq"),
        archived_at.alias("archived_at"),
        C.iso_timestamp(C.json_text_sql(*C.leaf("createdAt", "_"))).alias("created_at"),
        updated.alias("updated_at"),
        raw_props.alias("_raw_props"),
        F.expr(_association_ids_sql("_v", "object_type")).alias("associated_ids"),
    )


def crm_changes(records: DataFrame, properties: DataFrame) -> DataFrame:
    """Every good record as a change, properties cut to the catalog."""
    return cut_to_catalog(parse_records(records).filter(F.col("reason").isNull()), properties)


def cut_to_catalog(parsed: DataFrame, properties: DataFrame) -> DataFrame:
    """Parsed records with those of their properties that the catalog lists."""
    j = parsed.join(catalog_names(properties), "object_type", "left")
    props = F.map_filter(F.coalesce(F.col("_raw_props"), F.create_map().cast("map<string,string>")),
                         lambda k, _: F.coalesce(F.array_contains(F.col("_names"), k), F.lit(False)))
    return j.withColumn("properties", props).drop("_raw_props", "_names")


def record_rejects(records: DataFrame) -> DataFrame:
    """Records that are not JSON objects with a non-empty text id."""
    return parse_records(records).filter(F.col("reason").isNotNull()).select("record_id", "object_type", "reason")


def current_objects(records: DataFrame, properties: DataFrame) -> DataFrame:
    """Type 1: one row per surviving (object_type, id), archived deletes applied."""
    ch = crm_changes(records, properties)
    won = changes.scd1(ch, ["object_type", "id"], "seq", tiebreak=["fetched_at", "record_id"], is_delete="is_delete")
    return won.select(*OBJECT_COLUMNS)


def object_history(records: DataFrame, properties: DataFrame) -> DataFrame:
    """Type 2: every distinct version with its validity interval, closed by archiving."""
    ch = crm_changes(records, properties)
    hist = changes.scd2(ch, ["object_type", "id"], "seq", tracked=["properties", "associated_ids"],
                        tiebreak=["fetched_at", "record_id"], is_delete="is_delete",
                        split_by=F.date_trunc("month", F.col("seq")))
    return hist.select("object_type", "id", "valid_from", "valid_to", "is_current", "properties", "associated_ids")


def tombstones(records: DataFrame, offset: str = "2025-02-01T00:00:00Z") -> DataFrame:
    """Archived records after the saved offset, archive time as the cursor."""
    parsed = parse_records(records.filter(F.col("from_archive"))).filter(F.col("reason").isNull())
    t = cursors.to_tombstones(parsed, "archived_at", offset)
    return t.select("object_type", "id", "archived_at", "cursor").distinct()


def typed_properties(current: DataFrame, properties: DataFrame, object_type: str) -> tuple[DataFrame, DataFrame]:
    """One typed column per catalogued property of ``object_type``.

    ``bool`` properties become booleans (word forms, ``''`` false, other text
    true); ``number`` properties become whole numbers (decimal text truncated
    toward zero, other text NULL and quarantined); the rest stay text.  The
    catalog is tiny metadata, so its rows are read on the driver to build the
    projection.  Returns ``(typed, rejects)``.
    """
    cat = (properties.filter((F.col("object_type") == object_type) & ~F.col("archived"))
           .select("name", "type").distinct().orderBy("name").collect())
    rows = current.filter(F.col("object_type") == object_type)
    cols, checks = [F.col("id")], []
    for r in cat:
        raw = "properties['" + r["name"].replace("'", "\\'") + "']"
        if r["type"] == "bool":
            cols.append(C.text_as_boolean(raw).alias(r["name"]))
        elif r["type"] == "number":
            cols.append(C.truncate_decimal_text(raw).alias(r["name"]))
            checks.append(r["name"])
        else:
            cols.append(F.expr(raw).alias(r["name"]))
    typed = rows.select(*cols, "properties")
    rejects = None
    for name in checks:
        bad = typed.filter(F.col("properties")[name].isNotNull() & F.col(name).isNull()).select(
            "id", F.lit(name).alias("property"), F.lit("not a decimal number").alias("reason"))
        rejects = bad if rejects is None else rejects.unionByName(bad)
    return typed.drop("properties"), rejects


CONTACT_COLUMNS = ("id", "email", "firstname", "lastname", "phone", "jobtitle", "company", "lifecyclestage",
                   "hs_email_optout", "num_notes", "createdate", "lastmodifieddate", "lead_score")


def association_edges(current: DataFrame) -> DataFrame:
    """One row per associated id of each current object, with its position."""
    target = F.element_at(F.create_map(*[x for k, t in ASSOCIATION_TARGET.items() for x in (F.lit(k), F.lit(t))]), F.col("object_type"))
    return current.select("object_type", "id", target.alias("target_type"),
                          F.posexplode("associated_ids").alias("position", "target_id")).select(
        "object_type", "id", F.col("position").cast("int"), "target_type", "target_id")


def deal_stage_totals(current: DataFrame) -> DataFrame:
    """Count and whole-number amount total of current deals per stage."""
    deals = current.filter(F.col("object_type") == "deals").select(
        F.col("properties")["dealstage"].alias("dealstage"),
        C.truncate_decimal_text("properties['amount']").alias("amount"))
    return deals.groupBy("dealstage").agg(
        F.count(F.lit(1)).alias("deals"), F.count("amount").alias("with_amount"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("total_amount"))


def next_cursor_per_type(current: DataFrame) -> DataFrame:
    """Next saved cursor per object type: the greatest ``updated_at``."""
    return cursors.next_cursor(current, "updated_at", by=["object_type"])


def _tables(spark, base):
    return landing.read(spark, base, "crm_records"), landing.read(spark, base, "crm_properties")


def current_objects_at(spark, base: str) -> DataFrame:
    return current_objects(*_tables(spark, base))


def object_history_at(spark, base: str) -> DataFrame:
    return object_history(*_tables(spark, base))


def tombstones_at(spark, base: str) -> DataFrame:
    return tombstones(landing.read(spark, base, "crm_records"))


def contact_properties_at(spark, base: str) -> DataFrame:
    records, props = _tables(spark, base)
    typed, _ = typed_properties(current_objects(records, props), props, "contacts")
    return typed.select(*CONTACT_COLUMNS)


def association_edges_at(spark, base: str) -> DataFrame:
    return association_edges(current_objects_at(spark, base))


def deal_stage_totals_at(spark, base: str) -> DataFrame:
    return deal_stage_totals(current_objects_at(spark, base))


# Object types that have tables of their own, with associations.
BUILT_IN_TYPES = ("contacts", "companies", "deals", "tickets")


def activity_objects(log: DataFrame) -> DataFrame:
    """Current calls, meetings and custom objects, upserted by id, without associations.

    ``log`` holds the objects as returned (kind ``object``) and the schemas that
    say which types and properties there are (kind ``schema``).
    """
    schemas = C.project_once(log.filter("kind = 'schema'"), {"_s": C.parse_json(F.col("record"))})
    schemas = schemas.select(F.expr("lower(try_variant_get(_s, '$.name', 'string'))").alias("object_type"),
                             F.expr("try_variant_get(_s, '$.properties', 'array<struct<name: string>>').name").alias("names"))
    schemas = schemas.filter((F.col("object_type") != "") & ~F.col("object_type").isin(*BUILT_IN_TYPES))
    catalog = schemas.select("object_type", F.explode("names").alias("name"), F.lit(False).alias("archived"))
    objects = log.filter("kind = 'object'").join(schemas.select("object_type").distinct(), "object_type", "left_semi")
    records = objects.select("record_id", "object_type", F.lit(False).alias("from_archive"), F.col("logged_at").alias("fetched_at"), "record")
    won = changes.scd1(crm_changes(records, catalog), ["object_type", "id"], "seq", tiebreak=["fetched_at", "record_id"], is_delete="is_delete")
    return won.select("object_type", "id", "created_at", "updated_at", "properties")


def activity_objects_at(spark, base: str) -> DataFrame:
    return activity_objects(landing.read(spark, base, "crm_log"))


def compacted_tombstones(records: DataFrame, properties: DataFrame, log: DataFrame) -> DataFrame:
    """The tombstones that some reader may still need: ``object_type, id, deleted_at``.

    A reader that holds an offset (kind ``reader`` of ``log``, not released)
    still reads deletes from there on, so only older ones can go; one that has
    read nothing yet keeps all of its type. Rebuilding the current objects
    from the landing doesn't use tombstones, so a dropped key stays deleted.
    """
    last = changes.scd1(crm_changes(records, properties), ["object_type", "id"], "seq", tiebreak=["fetched_at", "record_id"],
                        is_delete="is_delete", keep_tombstones=True)
    dead = last.filter("is_delete").select("object_type", "id", F.col("seq").alias("deleted_at"))
    readers = C.with_leaves(C.project_once(log.filter("kind = 'reader'"), {"_v": C.parse_json(F.col("record"))}), "_v",
                            {"position": "position", "released": "released_at"}, prefix="_")
    at = lambda n: C.iso_timestamp(C.json_text_sql(*C.leaf(n, "_")))
    held = readers.select("object_type", at("position").alias("position"), at("released").alias("released")).filter("released IS NULL")
    horizon = held.groupBy("object_type").agg(F.when(F.count("position") == F.count("*"), F.min("position")).alias("horizon"))
    kept = dead.join(horizon, "object_type", "left").filter("horizon IS NULL OR deleted_at >= horizon")
    return kept.select("object_type", "id", "deleted_at")


def compacted_tombstones_at(spark, base: str) -> DataFrame:
    return compacted_tombstones(*_tables(spark, base), landing.read(spark, base, "crm_log"))
