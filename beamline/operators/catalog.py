"""Catalog, tree, entity and cycle searches.

Names are matched exactly as stored: SQL LIKE is case-sensitive unless asked
otherwise, nothing is trimmed, and explicit lists match whole names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamline.operators.joins import checked_broadcast
from beamline.operators.ranking import global_row_number
from beamline.operators.samples import in_window, name_selector


def search_variables(catalog: DataFrame, pattern: str | None = None, names: Sequence[str] = ()) -> DataFrame:
    """Catalog variables matching ``pattern`` (LIKE) or listed in ``names``.

    ``by`` tells which selector matched, preferring the pattern.
    """
    by_pattern = F.col("variable").like(pattern) if pattern is not None else F.lit(False)
    by_list = F.col("variable").isin(list(names)) if names else F.lit(False)
    return catalog.filter(by_pattern | by_list).select(
        "variable", F.when(by_pattern, F.lit("pattern")).otherwise(F.lit("list")).alias("by")
    )


def search_in_system(catalog: DataFrame, system: str, pattern: str = "%") -> DataFrame:
    """Names of one system matching ``pattern``, ranked by code-point order."""
    found = catalog.filter((F.col("system") == F.lit(system)) & F.col("variable").like(pattern)).select("variable")
    return global_row_number(found, ["variable"], "rank")


def parse_name_list(text: str) -> tuple[list[str], list[str]]:
    """Splits 'a,/regex, b' into exact names and regular expressions."""
    exact, regexes = [], []
    for item in (part.strip() for part in text.split(",")):
        if not item:
            continue
        if item.startswith("/"):
            regexes.append(item[1:])
        else:
            exact.append(item)
    return exact, regexes


def search_regex(catalog: DataFrame, items: str) -> DataFrame:
    """Names matched by a comma list of exact names and '/regex' items.

    Regular expressions match anywhere in the name, ignoring case.
    ``n_items`` counts the items that match a name.
    """
    exact, regexes = parse_name_list(items)
    hits = [F.when(F.col("variable") == F.lit(name), 1).otherwise(0) for name in exact]
    hits += [F.when(F.col("variable").rlike("(?i)" + rx), 1).otherwise(0) for rx in regexes]
    total = sum(hits[1:], hits[0]) if hits else F.lit(0)
    return catalog.select("variable", total.cast("int").alias("n_items")).filter(F.col("n_items") > 0)


def stored_variables(feeds: Sequence[DataFrame], pattern: str = "%", ignore_case: bool = True) -> DataFrame:
    """Distinct stored names matching ``pattern`` with their row counts over all feeds."""
    names = None
    for feed in feeds:
        part = feed.select("variable").filter(name_selector(pattern, ignore_case=ignore_case))
        names = part if names is None else names.unionByName(part)
    return names.groupBy("variable").agg(F.count("*").alias("n_rows"))


def describe_variables(catalog: DataFrame, pattern: str = "%") -> DataFrame:
    """Description, unit, type and system of matching variables, as stored."""
    return catalog.filter(F.col("variable").like(pattern)).select(
        "variable", "description", "unit", "datatype", "system"
    )


def vector_labels(labels: DataFrame, catalog: DataFrame, pattern: str = "%") -> DataFrame:
    """Every label version of matching catalog variables, one row per element."""
    known = catalog.filter(F.col("variable").like(pattern)).select("variable")
    kept = labels.join(checked_broadcast(known), "variable", "left_semi")
    return kept.select("variable", "ts_ns", F.posexplode("labels").alias("position", "label")).select(
        "variable", "ts_ns", F.col("position").cast("int").alias("position"), "label"
    )


def clean_name(col):
    """A tree name as an identifier: space and - ; > < / : . become _, leading digit gets _."""
    replaced = F.translate(col, " -;></:.", "________")
    return F.when(replaced.rlike("^[0-9]"), F.concat(F.lit("_"), replaced)).otherwise(replaced)


def node_depths(nodes: DataFrame) -> DataFrame:
    """``(path, depth)``: edges from the root, following ``parent_path``.

    Resolved level by level: each round joins the children of the newest
    level (a checked broadcast of that level) and checkpoints the result, so
    every round starts from stored rows rather than a growing plan.  The
    loop runs once per level of the tree; more levels than nodes mean that
    paths repeat in a circle, which is an error.
    """
    from beamline.session import checkpoint_root

    checkpoint_root(nodes.sparkSession)
    links = nodes.select("path", "parent_path")
    frontier = links.filter(F.col("parent_path").isNull()).select("path", F.lit(0).alias("depth")).checkpoint(eager=True)
    levels = [frontier]
    n_nodes = links.count()
    while True:
        if len(levels) > n_nodes:
            raise ValueError("the tree has a circle of parents")
        nxt = (
            links.alias("c")
            .join(checked_broadcast(frontier).alias("p"), F.col("c.parent_path") == F.col("p.path"))
            .select(F.col("c.path").alias("path"), (F.col("p.depth") + 1).alias("depth"))
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    resolved = levels[0]
    for level in levels[1:]:
        resolved = resolved.unionByName(level)
    return resolved


def hierarchy_children(nodes: DataFrame) -> DataFrame:
    """Every non-root node with its identifier-safe name and depth."""
    depths = node_depths(nodes)
    return (
        nodes.filter(F.col("parent_path").isNotNull())
        .join(depths, "path", "left")
        .select("path", "parent_path", "name", clean_name(F.col("name")).alias("clean_name"),
                F.col("depth").cast("int").alias("depth"))
    )


def branches(nodes: DataFrame) -> DataFrame:
    """``(path, top)`` for every node and each node that it lies at or below.

    Each round joins the pairs with themselves, which doubles the levels that
    they span, so a tree of 70 levels needs seven rounds.  Parents in a circle
    lie below each other.
    """
    from beamline.session import checkpoint_root

    checkpoint_root(nodes.sparkSession)
    own, parent = F.col("path").alias("top"), F.col("parent_path").alias("top")
    pairs = nodes.select("path", own).union(nodes.where("parent_path is not null").select("path", parent)).distinct().checkpoint(eager=True)
    known = pairs.count()
    while True:
        upper = pairs.select(F.col("path").alias("middle"), "top")
        longer = pairs.withColumnRenamed("top", "middle").join(upper, "middle").select("path", "top")
        pairs = pairs.union(longer).distinct().checkpoint(eager=True)
        before, known = known, pairs.count()
        if known == before:
            return pairs


def subtree_usage(nodes: DataFrame, feeds: Sequence[DataFrame]) -> DataFrame:
    """Per node: nodes in its branch, distinct variables attached there, and what ``feeds`` hold of them.

    A sample is a distinct ``(variable, ts_ns)`` over all feeds; variables
    are reduced to a count and a last time each before they meet the tree.
    """
    below = branches(nodes)
    attached = nodes.select("path", F.explode("variables").alias("variable")).where("variable is not null").distinct()
    times = reduce(DataFrame.union, [f.select("variable", "ts_ns") for f in feeds])
    kept = times.join(checked_broadcast(attached.select("variable").distinct()), "variable", "left_semi").distinct()
    sizes = kept.groupBy("variable").agg(F.count("*").alias("n"), F.max("ts_ns").alias("last_ns"))
    held = below.join(attached, "path").select("top", "variable").distinct().join(sizes, "variable", "left")
    usage = held.groupBy("top").agg(
        F.count("*").alias("n_variables"), F.count("n").alias("n_stored"), F.sum("n").alias("n_samples"), F.max("last_ns").alias("last_ns")
    )
    counts = below.groupBy("top").agg(F.count("*").alias("n_nodes")).join(usage, "top", "left")
    figures = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_nodes", "n_variables", "n_stored", "n_samples")]
    return nodes.select("path", F.col("path").alias("top")).join(counts, "top").select("path", *figures, "last_ns")


def hierarchy_variables(nodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct variables attached to each node, flagged when absent from the catalog."""
    attached = nodes.select("path", F.explode("variables").alias("variable")).filter(
        F.col("variable").isNotNull()
    ).distinct()
    known = catalog.select("variable", F.lit(True).alias("in_catalog"))
    return attached.join(checked_broadcast(known), "variable", "left").select(
        "path", "variable", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")
    )


def _key(name: str):
    return F.col("keys").getItem(name)


def matching_entities(entities: DataFrame, pattern: str) -> DataFrame:
    """Entities with at least one key value matching ``pattern`` (LIKE)."""
    return entities.filter(F.exists(F.map_values("keys"), lambda v: v.like(pattern)))


def search_entities(entities: DataFrame, pattern: str) -> DataFrame:
    """Matching entities with their device, property and variable name keys."""
    return matching_entities(entities, pattern).select(
        "entity_id", "system",
        _key("device").alias("device"), _key("property").alias("property"),
        _key("variable_name").alias("variable_name"),
    )


def search_devices(entities: DataFrame, pattern: str) -> DataFrame:
    """Distinct (device, property) of matching entities that have a device key."""
    return (
        matching_entities(entities, pattern)
        .filter(_key("device").isNotNull())
        .groupBy(_key("device").alias("device"), _key("property").alias("property"))
        .agg(F.count("*").alias("n_entities"))
    )


def search_cycles(cycles: DataFrame, pattern: str, t1: int, t2: int | None) -> DataFrame:
    """Cycle names matching ``pattern`` with marks in [t1, t2]; repeated marks count once."""
    return (
        cycles.filter(F.col("name").like(pattern) & in_window(t1, t2))
        .groupBy("name")
        .agg(
            F.count_distinct("ts_ns").alias("n_marks"),
            F.min("ts_ns").alias("first_ns"),
            F.max("ts_ns").alias("last_ns"),
        )
    )


def labelled_element_stats(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Per vector variable, label version in force and element position: valid values and their mean.

    ``vectors`` holds ``(variable, ts_ns, value ARRAY<DOUBLE>)``.  Each
    sample takes the label version with the greatest time at or before it
    (a bucketed as-of join; versions repeated at one time collapse to one),
    and element ``i`` is named by that version's ``i``-th label, or null
    beyond its labels or without a version.  Null and NaN elements are not
    counted.  Elements are aggregated with map-side combining, so a busy
    variable is pre-aggregated in every task.
    """
    from beamline.operators.asof import asof_backward

    versions = labels.groupBy("variable", "ts_ns").agg(F.max("labels").alias("labels"))
    tagged = asof_backward(vectors, versions, ["variable"], ["labels"], match_ts="version_ns")
    elems = tagged.select("variable", "version_ns", "labels", F.posexplode("value").alias("position", "x"))
    valid = elems.filter(F.col("x").isNotNull() & ~F.isnan("x"))
    return valid.groupBy("variable", "version_ns", F.col("position").cast("int").alias("position")).agg(
        F.first(F.get(F.col("labels"), F.col("position"))).alias("label"),
        F.count("*").alias("n"), F.avg("x").alias("mean"),
    )
