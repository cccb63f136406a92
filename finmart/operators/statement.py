"""Hierarchical income statements for every report group and month.

The layout table describes the statement: ``section`` headers, ``account`` and ``category`` rules
that become one line when ledger rows match, ``wildcard`` accounts that become a header plus one
line per category found, and ``total`` rows that are signed sums of earlier lines chosen by path
prefix. The plan is:

1. Each department's cells are matched with the layout rules (a small, fixed table, broadcast) and summed
   per line. Totals are sums too, so every department gets its own share of them here. Amounts are summed as
   exact integer cents (longs, not wide decimals) and turned back into ``decimal(38,2)`` once, on output.
2. ``sums_of_groups``: deal these sums to the groups and add them up. A department that many groups share
   has a statement line in each of them, so statements can be far larger than the ledger. They are therefore
   made inside the tasks that add up the sums, and are never shuffled or stored.
3. Headers, line numbers and texts come from the layout, within the same tasks.
"""

from __future__ import annotations

import dataclasses
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions.finance import ledger_category
from finmart.operators.groups import GroupIndex
from finmart.schemas import AMOUNTS, MONEY_SUM
from finmart.session import shared_dir

SEP = "|"
LINE_KINDS = ("account", "category", "wildcard")
GROUP_PARTS = 16


@dataclasses.dataclass(frozen=True)
class LayoutRow:
    pos: int
    kind: str
    hier: str
    label: str
    account: str | None
    category: str | None
    sign: int
    terms: tuple[tuple[str, int], ...]


def read_layout(layout: DataFrame) -> list[LayoutRow]:
    """The statement layout as configuration, ordered by position.

    The layout is written by hand and does not grow with the data.
    """
    rows = layout.collect()
    out = []
    for r in rows:
        terms = tuple((t["prefix"], int(t["sign"])) for t in (r["terms"] or []))
        out.append(
            LayoutRow(
                pos=int(r["pos"]),
                kind=r["kind"],
                hier=SEP.join(r["path"] or []),
                label=r["label"],
                account=r["account"],
                category=r["category"],
                sign=int(r["sign"]),
                terms=terms,
            )
        )
    return sorted(out, key=lambda x: x.pos)


def layout_with_hier(layout: DataFrame) -> DataFrame:
    return layout.withColumn("hier", F.array_join("path", SEP))


def _amount_sums() -> list[Column]:
    return [F.sum(a).alias(a) for a in AMOUNTS]


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for plans that read it several times.

    It keeps its partitioning. Unlike a cached table it is never matched by a later plan, so a statement
    always shows the ledger as it is when the job runs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def to_cents(c: Column | str) -> Column:
    """A 2-decimal amount as exact integer cents."""
    col = F.col(c) if isinstance(c, str) else c
    return (col * 100).cast("long")


def from_cents(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY_SUM)


def _money(df: DataFrame) -> DataFrame:
    """Cents columns back to ``decimal(38,2)`` amounts."""
    return df.select(*[from_cents(c).alias(c) if c in AMOUNTS else F.col(c) for c in df.columns])


def _ledger_cells(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "month", "ledger_acct", "dept_id", ledger_category().alias("category"), *[to_cents(a).alias(a) for a in AMOUNTS]
    )


def dept_cells(ledger: DataFrame) -> DataFrame:
    """Ledger amounts in cents per (dept_id, month, ledger_acct, category), repeats included."""
    return _ledger_cells(ledger).groupBy("dept_id", "month", "ledger_acct", "category").agg(*_amount_sums())


@dataclasses.dataclass
class GroupCells:
    """Ledger amounts in cents by department, month, account and category, and the groups that statements are for."""

    cells: DataFrame
    index: GroupIndex


def group_cells(ledger: DataFrame, index: GroupIndex) -> GroupCells:
    """The cells of all groups' statements, repeats included."""
    return GroupCells(_ledger_cells(ledger), index)


def _dept_lines(
    cells: DataFrame, layout: DataFrame, kinds: tuple[str, ...], totals: list[LayoutRow] | None = None, headers: tuple[LayoutRow, ...] = ()
) -> DataFrame:
    """Cents per (dept_id, month, pos, category) of the lines of some rule kinds; ``category`` is null but for wildcards.

    With ``totals``, each month of a department also has its share of every total, and a row of zeros without a position.
    It has its share of those ``headers`` that stand above one of its lines, too.
    """
    above = ", ".join(f"IF(startswith(beneath, {sql_literal(h.hier + SEP)}), {h.pos}, NULL)" for h in headers)
    rules = layout_with_hier(layout).where(F.col("kind").isin(*kinds)).select(
        "pos", "kind", "hier", F.col("account").alias("rule_account"), F.col("category").alias("rule_category"), "sign",
        F.when(F.col("kind") == "wildcard", F.concat("hier", F.lit(SEP))).otherwise(F.col("hier")).alias("beneath"),
    ).withColumn("above", F.expr(f"array_compact(array({above or 'int(NULL)'}))"))
    taken = (F.col("ledger_acct") == F.col("rule_account")) & (
        (F.col("kind") == "account")
        | ((F.col("kind") == "category") & (F.col("category") == F.col("rule_category")))
        | ((F.col("kind") == "wildcard") & F.col("category").isNotNull())
    )
    matched = cells.join(F.broadcast(rules), taken, "inner" if totals is None else "left")
    wild = F.col("kind") == "wildcard"
    matched = matched.select(
        "dept_id", "month", "pos", F.when(wild, F.col("category")).alias("category"), "sign", "above",
        F.when(wild, _wildcard_hier()).otherwise(F.col("hier")).alias("hier"), *AMOUNTS,
    )
    if totals is not None:
        parts = ["named_struct('pos', pos, 'category', category, 'coef', int(sign))", "named_struct('pos', int(NULL), 'category', string(NULL), 'coef', 0)"]
        parts += [f"named_struct('pos', {t.pos}, 'category', string(NULL), 'coef', int(coalesce(sign * ({_total_coefficient(t)}), 0)))" for t in totals]
        shares = f"array({', '.join(parts)})"
        if headers:
            shares = f"concat({shares}, transform(coalesce(above, array()), h -> named_struct('pos', h, 'category', string(NULL), 'coef', int(sign))))"
        matched = matched.select("dept_id", "month", F.explode(F.expr(shares)).alias("part"), *AMOUNTS)
        matched = matched.select("dept_id", "month", "part.pos", "part.category", F.coalesce("part.coef", F.lit(0)).alias("sign"), *AMOUNTS)
    signed = matched.select("dept_id", "month", "pos", "category", *[(F.col(a) * F.col("sign")).alias(a) for a in AMOUNTS])
    return signed.groupBy("dept_id", "month", "pos", "category").agg(*_amount_sums())


def _wildcard_hier() -> Column:
    return F.concat("hier", F.lit(SEP), "rule_account", F.lit("-"), "category")


def sums_of_groups(lines: DataFrame, index: GroupIndex) -> DataFrame:
    """Sums per (part, month, group_id, pos, category) of department lines.

    Groups are split into ``GROUP_PARTS`` parts. A department's lines are sent once to every part that has one of its
    groups, however many these are, and only there get a copy for each group. ``part`` and ``month`` deal the
    rows, so a later step whose keys include both needs no shuffle.
    """
    # Exploded, as from a plain column the planner derives ever new filters when a report is for one group.
    members = index.member_pairs().select("*", F.explode(F.array(F.pmod(F.hash("group_id"), F.lit(GROUP_PARTS)))).alias("part"))
    sent = lines.join(F.broadcast(members.select("dept_id", "part").distinct()), "dept_id")
    # Copies are made after the shuffle, so its size doesn't tell how many tasks they need; the number of groups does.
    sent = sent.repartition(min(max(index.n_groups // 4, 8), 1024), "month", "part")
    copies = sent.join(F.broadcast(members), ["dept_id", "part"])
    return copies.groupBy("part", "month", "group_id", "pos", "category").agg(*_amount_sums())


def _with_texts(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Add ``kind``, ``hier`` and ``label`` of statement rows by their layout position and category."""
    texts = layout_with_hier(layout).select("pos", F.col("kind").alias("rule"), "hier", "label", F.col("account").alias("rule_account"))
    found = rows.join(F.broadcast(texts), "pos")
    line = F.col("category").isNotNull()
    header = (F.col("rule") == "section") | ((F.col("rule") == "wildcard") & ~line)
    return found.withColumns(
        {
            "kind": F.when(header, "header").when(F.col("rule") == "total", "total").otherwise("line"),
            "hier": F.when(line, _wildcard_hier()).otherwise(F.col("hier")),
            "label": F.when(F.col("category") == "", "(Blank)").otherwise(F.coalesce("category", "label")),
        }
    )


def statement_leaves(cells: GroupCells, layout: DataFrame) -> DataFrame:
    """Account and category lines that match ledger rows: group_id, month, pos, hier, label, amounts."""
    lines = sums_of_groups(_dept_lines(cells.cells, layout, ("account", "category")), cells.index)
    return _money(_with_texts(lines, layout).select("group_id", "month", "pos", "hier", "label", *AMOUNTS))


def statement_wildcards(cells: GroupCells, layout: DataFrame) -> DataFrame:
    """A line for each category of a wildcard account: group_id, month, pos, rank (by code point), hier, label, amounts."""
    lines = sums_of_groups(_dept_lines(cells.cells, layout, ("wildcard",)), cells.index)
    order = Window.partitionBy("part", "month", "group_id", "pos").orderBy("category")
    ranked = _with_texts(lines.withColumn("rank", F.row_number().over(order).cast("int")), layout)
    return _money(ranked.select("group_id", "month", "pos", "rank", "hier", "label", *AMOUNTS))


def sql_literal(value) -> str:
    """A Spark SQL literal for a Python str, int or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _total_coefficient(total: LayoutRow) -> str:
    """SQL: sum of the signs of the terms a line falls under, for lines placed before the total."""
    terms = " + ".join(
        f"CASE WHEN startswith(hier, {sql_literal(prefix)}) THEN {int(sign)} ELSE 0 END" for prefix, sign in total.terms
    ) or "0"
    return f"CASE WHEN pos < {total.pos} THEN {terms} ELSE 0 END"


def statement_totals(cells: GroupCells, layout: DataFrame, layout_rows: list[LayoutRow]) -> DataFrame:
    """Total rows of every block: pos, label and the signed sums of earlier lines by prefix."""
    totals = [t for t in layout_rows if t.kind == "total"]
    lines = _dept_lines(cells.cells, layout, LINE_KINDS, totals).where(F.col("pos").isin([t.pos for t in totals]))
    return _money(_with_texts(sums_of_groups(lines, cells.index), layout).select("group_id", "month", "pos", "label", *AMOUNTS))


def income_statement(cells: GroupCells, layout: DataFrame, layout_rows: list[LayoutRow], header_sums: bool = False) -> DataFrame:
    """Full ordered statement of every (group, month) block with member ledger rows.

    Sections and wildcard headers are ``header`` rows with 0 amounts; account, category and wildcard
    lines are ``line`` rows when ledger rows match; totals are ``total`` rows. ``line_no`` numbers
    the rows of a block in layout order, a wildcard's lines following its header by category.
    With ``header_sums``, a header has the sum of the lines beneath it instead of 0.
    """
    headers = tuple(r for r in layout_rows if r.kind in ("section", "wildcard"))
    totals = [t for t in layout_rows if t.kind == "total"]
    rows = sums_of_groups(_dept_lines(cells.cells, layout, LINE_KINDS, totals, headers if header_sums else ()), cells.index)
    # The row of zeros becomes the headers.
    zeros = F.array(*[F.lit(h.pos) for h in headers]).cast("array<int>")
    rows = rows.select("*", F.explode_outer(F.when(F.col("pos").isNull(), zeros)).alias("header"))
    rows = rows.withColumn("pos", F.coalesce("header", "pos")).where(F.col("pos").isNotNull())
    # Rows are in order of month first, so a table by month is written without sorting them again.
    block = Window.partitionBy("month", "part", "group_id")
    if header_sums:
        # A header with a sum comes just before its zeros, which are then left out.
        before = F.lag("pos").over(block.orderBy("pos", "category", F.col("header").isNotNull()))
        rows = rows.withColumn("before", before).where(F.col("header").isNull() | ~F.col("before").eqNullSafe(F.col("pos")))
    order = block.orderBy("pos", "category")
    rows = _with_texts(rows.withColumn("line_no", F.row_number().over(order).cast("int")), layout)
    return _money(rows.select("group_id", "month", "line_no", "kind", "hier", "label", *AMOUNTS))


def unmapped_ledger_rows(ledger: DataFrame, layout: DataFrame) -> DataFrame:
    """Ledger rows that no layout rule takes, with their category; taken plus unmapped is the ledger."""
    led = ledger.withColumn("category", ledger_category())
    rules = layout.select("kind", F.col("account").alias("r_acct"), F.col("category").alias("r_cat"))
    acct_rules = F.broadcast(rules.where(F.col("kind") == "account").select("r_acct").distinct())
    cat_rules = F.broadcast(rules.where(F.col("kind") == "category").select("r_acct", "r_cat").distinct())
    wild_rules = F.broadcast(rules.where(F.col("kind") == "wildcard").select("r_acct").distinct())
    out = led.join(acct_rules, led["ledger_acct"] == acct_rules["r_acct"], "left_anti")
    out = out.join(
        cat_rules, (out["ledger_acct"] == cat_rules["r_acct"]) & (out["category"] == cat_rules["r_cat"]), "left_anti"
    )
    out = out.join(
        wild_rules, (out["ledger_acct"] == wild_rules["r_acct"]) & out["category"].isNotNull(), "left_anti"
    )
    return out.select(*ledger.columns, "category")


def _paths_above(path: Column) -> Column:
    """The beginnings of a path that end just before a ``|``."""
    parts = F.split(path, r"\|", -1)
    return F.when(
        F.size(parts) > 1, F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.array_join(F.slice(parts, 1, i), SEP))
    ).otherwise(F.array().cast("array<string>"))


def _only_headers_above(cells: GroupCells, layout_rows: list[LayoutRow]) -> bool:
    """Whether all that stands above other rows is headers, and all beneath them is lines.

    Other layouts are possible, and so are categories such as ``Beds`` and ``Beds|Rent``, of which one is beneath the other.
    """
    paths = [r.hier + SEP * (r.kind == "wildcard") for r in layout_rows]
    wild = [r for r in layout_rows if r.kind == "wildcard"]
    above = [r.hier + SEP for r in layout_rows if r.kind not in ("section", "wildcard")] + [f"{w.hier}{SEP}{w.account}-" for w in wild]
    totals = [r.hier for r in layout_rows if r.kind == "total"]
    headers = [r.hier + SEP for r in layout_rows if r.kind in ("section", "wildcard")]
    accounts = {w.account for w in wild if w.account is not None}
    if (
        any(p.startswith(a) for p in paths for a in above)
        or any(t.startswith(h) for t in totals for h in headers)
        or any(SEP in a or any(b.startswith(f"{a}-") for b in accounts) for a in accounts)
    ):
        return False
    lines = cells.cells.where(F.col("ledger_acct").isin(*accounts)).select("ledger_acct", "category")
    deep = lines.where(F.col("category").contains(SEP)).distinct()
    upper = deep.select("ledger_acct", F.explode(_paths_above(F.col("category"))).alias("category"))
    return lines.join(upper, ["ledger_acct", "category"], "left_semi").isEmpty()


def rolled_up_statement(cells: GroupCells, layout: DataFrame, layout_rows: list[LayoutRow]) -> DataFrame:
    """The income statement with the amounts of ``statement_subtotals``.

    Where only headers stand above lines, departments bring their shares of the headers, and statements are neither stored nor shuffled.
    """
    if _only_headers_above(cells, layout_rows):
        return income_statement(cells, layout, layout_rows, header_sums=True)
    return statement_subtotals(income_statement(cells, layout, layout_rows), ("kind", "label"))


def with_depth(statement: DataFrame) -> DataFrame:
    """Rows of a rolled-up statement with their depth in the path tree; those at the top are key rows."""
    depth = F.size(F.split("hier", r"\|", -1))
    return statement.select("group_id", "month", "line_no", "hier", depth.cast("int").alias("depth"), (depth == 1).alias("is_key"), *AMOUNTS)


def statement_subtotals(statement: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Roll amounts up the path tree within each (group, month) block. Columns in ``keep`` stay as they are.

    A row's descendants are the rows whose hier starts with its hier followed by ``|``. A row with
    descendants shows the sum over its descendants that have none themselves; other rows keep their
    own amounts. Each row's ancestors are the prefixes of its hier that end just before a ``|``, so
    the rollup is one explode and one aggregation rather than a comparison of all row pairs.
    """
    # The statement is read three times below (ancestors, leaves, result); keep it rather than
    # building it three times.
    statement = materialise(statement)
    base = statement.select("group_id", "month", "line_no", "hier", *keep, *AMOUNTS, _paths_above(F.col("hier")).alias("anc"))
    exploded = base.select("group_id", "month", "hier", F.explode("anc").alias("anc"), *AMOUNTS)
    has_desc = exploded.select("group_id", "month", F.col("anc").alias("hier")).distinct()
    leaves = base.join(has_desc, ["group_id", "month", "hier"], "left_anti")
    leaf_sums = (
        leaves.select("group_id", "month", F.explode("anc").alias("hier"), *AMOUNTS)
        .groupBy("group_id", "month", "hier")
        .agg(*[F.sum(a).alias(f"sub_{a}") for a in AMOUNTS])
    )
    out = base.join(leaf_sums, ["group_id", "month", "hier"], "left")
    depth = F.size(F.split("hier", r"\|", -1))
    return out.select(
        "group_id",
        "month",
        "line_no",
        "hier",
        depth.cast("int").alias("depth"),
        (depth == 1).alias("is_key"),
        *keep,
        *[F.coalesce(F.col(f"sub_{a}"), F.col(a)).cast(MONEY_SUM).alias(a) for a in AMOUNTS],
    )


def statement_variance(statement: DataFrame) -> DataFrame:
    """``variances`` of an income statement whose headers have no sums yet."""
    return variances(statement_subtotals(statement, ("kind", "label")))


def variances(rows: DataFrame) -> DataFrame:
    """Actual less budget of every statement row, headers with the sums beneath them, in money and as a percentage of the budget.

    A percentage is null where the budget is 0, and a negative budget turns its sign, as in the ledger workbooks.
    """

    def percent(part: str, whole: str) -> Column:
        return F.when(F.col(whole) != 0, F.col(part).cast("double") / F.col(whole).cast("double") * 100)

    rows = rows.withColumns({f"variance{x}": (F.col(f"actual{x}") - F.col(f"budget{x}")).cast(MONEY_SUM) for x in ("", "_ytd")})
    rows = rows.withColumns({f"variance{x}_pct": percent(f"variance{x}", f"budget{x}") for x in ("", "_ytd")})
    amounts = [f"{a}{x}" for x in ("", "_ytd") for a in ("actual", "budget", "variance")]
    return rows.select("group_id", "month", "line_no", "kind", "hier", "label", *amounts[:3], "variance_pct", *amounts[3:], "variance_ytd_pct")


def statement_measures(statement: DataFrame, settings) -> DataFrame:
    """Year-to-date revenue, expense and salary measures of statement rows, per (group_id, month)."""

    def starts(prefixes):
        cond = F.lit(False)
        for p in prefixes:
            cond = cond | F.col("hier").startswith(F.lit(p))
        return cond

    rev = starts(settings.revenue_prefixes)
    sal = starts(settings.salary_prefixes)
    exp = (F.col("kind") == "total") & (F.col("hier") == F.lit(settings.expense_total_hier))
    zero = F.lit(0).cast(MONEY_SUM)

    def s(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), zero).cast(MONEY_SUM)

    return statement.groupBy("group_id", "month").agg(
        s(rev, "actual_ytd").alias("rev_ytd"),
        s(rev, "budget_ytd").alias("rev_budget_ytd"),
        s(exp, "actual_ytd").alias("exp_ytd"),
        s(exp, "budget_ytd").alias("exp_budget_ytd"),
        s(sal, "actual_ytd").alias("sal_ytd"),
    )
