"""DuckDB SQL fragments for textbook least-squares reconciliation. Suitable for groups of a few hundred leaves."""

WEIGHT_EXPRS = {
    "mint": "if(resid_var < 0.01, 0.01, resid_var)",
    "mint_ols": "1::DOUBLE",
}


def weighted_forecasts_sql(forecasts_table: str, *methods: str) -> str:
    """Build a subquery that repeats the forecasts once per method, adding ``method`` and ``weight`` columns."""
    selects = (
        f"SELECT *, '{method}' AS method, {WEIGHT_EXPRS[method]} AS weight FROM {forecasts_table}"
        for method in methods
    )
    return f"({' UNION ALL '.join(selects)})"


def projection_cte(forecasts: str, group_keys: str, keys: str) -> str:
    """Build the ``projected`` CTE, which adds the reconciled ``new_mean`` and ``new_variance`` to the forecasts.

    Requires WITH RECURSIVE. Each group's normal matrix is inverted by Gauss-Jordan elimination, pivoting on one
    leaf per iteration. ``gains`` holds the projection matrix.
    """
    ancestor_condition = " AND ".join(
        f"above.{key} IN (below.{key}, '<aggregated>')" for key in keys.split(", ")
    )
    return f"""
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {group_keys}) AS problem, '<aggregated>' NOT IN ({keys}) AS is_leaf,
           row_number() OVER (PARTITION BY {group_keys} ORDER BY is_leaf DESC, {keys}) AS node
    FROM {forecasts}),
summing AS MATERIALIZED (
    SELECT above.problem, above.node, below.node AS leaf, above.weight
    FROM numbered AS above JOIN numbered AS below ON above.problem = below.problem AND below.is_leaf AND {ancestor_condition}),
normal AS (
    SELECT problem, leaf, other, sum(entry) AS entry
    FROM (SELECT problem, a.leaf, b.leaf AS other, 1 / a.weight AS entry
          FROM summing AS a JOIN summing AS b USING (problem, node)
          UNION ALL
          SELECT problem, a.node, b.node, 0
          FROM numbered AS a JOIN numbered AS b USING (problem, is_leaf) WHERE is_leaf)
    GROUP BY ALL),
swept AS (
    SELECT 0::BIGINT AS step, problem, leaf, list(entry ORDER BY other) AS entries FROM normal GROUP BY ALL
    UNION ALL
    SELECT step, problem, leaf,
           list_transform(pairs, lambda pair, other:
               if(leaf = step OR other = step, 0, pair[1]) + factor * if(other = step, 1, pair[2]))
    FROM (SELECT solved.leaf AS step, own.problem, own.leaf, list_zip(own.entries, solved.entries) AS pairs,
                 if(own.leaf = solved.leaf, 1, -own.entries[solved.leaf]) / solved.entries[solved.leaf] AS factor
          FROM swept AS own JOIN swept AS solved ON own.problem = solved.problem AND own.step + 1 = solved.leaf)),
inverse AS (
    SELECT problem, leaf AS moved, generate_subscripts(entries, 1) AS leaf, unnest(entries) AS entry
    FROM swept WHERE step = len(entries)),
gains AS (
    SELECT problem, node, source, sum(gain) AS gain
    FROM (SELECT problem, moved AS leaf, node AS source, sum(entry / weight) AS gain
          FROM inverse JOIN summing USING (problem, leaf) GROUP BY problem, moved, node)
    JOIN summing USING (problem, leaf) GROUP BY ALL),
moments AS (
    SELECT problem, node, sum(gain * mean) AS summed_mean, sum(gain ** 2 * variance) AS summed_variance
    FROM gains JOIN (SELECT problem, node AS source, mean, variance FROM numbered) USING (problem, source)
    GROUP BY ALL),
projected AS (
    SELECT *, if(bool_or(mean + weight IS NULL) OVER whole, NULL, coalesce(summed_mean, 0)) AS new_mean,
           if(bool_or(mean + weight + variance IS NULL) OVER whole, NULL, coalesce(summed_variance, 0)) AS new_variance
    FROM numbered LEFT JOIN moments USING (problem, node) WINDOW whole AS (PARTITION BY problem))"""
