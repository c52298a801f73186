"""As-of attachment of entity state to probe rows.

A probe (a match side, a lineup player, a fixture) needs the latest state of
an entity strictly before it.  Probes and state rows are unioned and one
window per scope takes ``last(state, ignorenulls)`` over the rows before the
probe.  This is a sort within each entity partition -- no range join and no
pairing of probes with all earlier rows.  Scopes that refine the entity key
(venue, opponent, season) share its hash partitioning, so the union shuffles
once and each scope only re-sorts.

Ordering is ``(date, _fx, match_id, _kind)``: ``_fx`` places a probe
relative to the state rows of its own date (0 for a played match, so earlier
matches of the same day count; 1 for a fixture that sees its whole date; -1
for one that sees only earlier dates) and ``_kind`` puts a probe before the
state row of its own match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("date", "_fx", "match_id", "_kind")


def asof_attach(
    probes: DataFrame,
    states: Sequence[tuple[DataFrame, Sequence[tuple[Sequence[str], str, Sequence[str]]]]],
    by: Sequence[str],
) -> DataFrame:
    """Attach latest earlier states to ``probes``.

    ``probes`` carries ``by``, every scope key, ``date``, ``_fx`` and
    ``match_id``.  ``states`` is a list of ``(frame, scopes)``; each frame
    carries ``by``, its scope keys, ``date`` and ``match_id``, and each scope
    is ``(extra_keys, name, columns)``: the columns become a struct ``name``
    on the probe, taken from the latest earlier state row with the same
    ``by + extra_keys`` (null when there is none).
    """
    probe_cols = probes.columns
    parts = [probes.withColumn("_kind", F.lit(0))]
    scope_list = []
    for frame, scopes in states:
        keys = set(by) | {"date", "match_id"}
        for extra, _, _ in scopes:
            keys |= set(extra)
        structs = [F.struct(*[F.col(c) for c in cols]).alias(name) for extra, name, cols in scopes]
        parts.append(
            frame.select(*sorted(keys), *structs).withColumn("_fx", F.lit(0)).withColumn("_kind", F.lit(1))
        )
        scope_list.extend(scopes)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    out = union.repartition(*by)
    for extra, name, _ in scope_list:
        w = Window.partitionBy(*by, *extra).orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn(name, F.last(F.col(name), ignorenulls=True).over(w))
    return out.where(F.col("_kind") == 0).select(*probe_cols, *[name for _, name, _ in scope_list])
