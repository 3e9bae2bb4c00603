"""Name lookups and constraint checks as plain SQL (DuckDB dialect).

The tests compare the Spark plans with these statements.
"""

from encore import schemas

RESOLVE_NAMES = """
SELECT 'venue' AS kind, venuename AS name, min(venueid) AS id, count(*) AS namesakes
FROM venue WHERE venuename IS NOT NULL GROUP BY venuename
UNION ALL
SELECT 'act', actname, min(actid), count(*) FROM act WHERE actname IS NOT NULL GROUP BY actname
"""


def _column_check_rows():
    rows = []
    for table, schema in schemas.DATA_TABLES.items():
        for f in schema.fields:
            rows.append((table, f.name, "not_null", f"{f.name} IS NULL"))
        rows += [(t, c, "range", f"{c} <= 0") for t, c in schemas.POSITIVE if t == table]
        rows += [(t, c, "range", f"{c} < 0") for t, c in schemas.NON_NEGATIVE if t == table]
        rows += [(t, c, "length", f"length({c}) > {n}")
                 for (t, c), n in schemas.MAX_LENGTH.items() if t == table]
    return rows


CHECK_COLUMN_CONSTRAINTS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS check_name, "
    f"count(*) FILTER (WHERE {cond}) AS violations FROM {t}"
    for t, c, k, cond in _column_check_rows())

CHECK_KEY_CONSTRAINTS = "\nUNION ALL\n".join(
    [f"SELECT '{t}_pk' AS check_name, count(*) AS violations FROM {t} "
     f"WHERE {k} IS NULL OR {k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)"
     for t, k in schemas.PRIMARY_KEYS.items()]
    + [f"SELECT '{name}', count(*) FROM {child} WHERE {col} IS NULL "
       f"OR {col} NOT IN (SELECT {pc} FROM {parent} WHERE {pc} IS NOT NULL)"
       for name, (child, col, parent, pc) in schemas.FOREIGN_KEYS.items()])
