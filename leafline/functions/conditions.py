"""Rule conditions as two-valued Spark Columns.

Spec conditions are short boolean texts over the spec's fields, such as
``jl_age == umc_age || jl_age == yc_age`` or ``bank_marital != null``. Every row
must go left or right, so a condition is never null: each comparison with a
missing value is false. The text is read into a tiny syntax tree once, on the
driver; the tree then becomes one Column that Catalyst optimizes, pushes down
and code-generates like any other predicate.

Semantics:

* ``x != null`` holds when ``x`` has a value; ``x == null`` is always false
  (write ``x != null`` negated with ``!`` to test absence).
* ``a == b`` holds only when both sides have a value and are equal; text
  compares exactly, so ``"3"``, ``"3.0"`` and ``" 3"`` differ. A text field
  never equals a number literal.
* ``a != b`` holds when exactly one side is missing or both differ; two
  missing values are neither equal nor unequal.
* ``<``, ``<=``, ``>``, ``>=`` with a missing side are false.
* ``&&``, ``||`` and ``!`` combine the two-valued results.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ConditionError(ValueError):
    """Raised for condition text that cannot be read."""


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Literal:
    value: object  # None, bool, float or str


@dataclass(frozen=True)
class Compare:
    op: str
    left: "Expr"
    right: "Expr"


@dataclass(frozen=True)
class Logic:
    op: str  # "&&" or "||"
    left: "Expr"
    right: "Expr"


@dataclass(frozen=True)
class Not:
    operand: "Expr"


Expr = Union[Field, Literal, Compare, Logic, Not]

_TOKEN = re.compile(
    r"""\s*(?:
        (?P<num>[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|\.[0-9]+(?:[eE][+-]?[0-9]+)?)
      | (?P<str>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")
      | (?P<op>==|!=|<=|>=|&&|\|\||[<>!()-])
      | (?P<name>[A-Za-z_][A-Za-z0-9_]*)
    )""",
    re.VERBOSE,
)

_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=")


def _tokens(text: str) -> list[tuple[str, str]]:
    out: list[tuple[str, str]] = []
    pos = 0
    text = text.rstrip()
    while pos < len(text):
        m = _TOKEN.match(text, pos)
        if m is None or m.end() == pos:
            raise ConditionError(f"cannot read condition {text!r} at position {pos}: {text[pos:pos + 12]!r}")
        kind = m.lastgroup
        out.append((kind, m.group(kind)))
        pos = m.end()
    return out


class _Reader:
    def __init__(self, text: str):
        self.text = text
        self.toks = _tokens(text)
        self.i = 0

    def peek(self) -> tuple[str, str] | None:
        return self.toks[self.i] if self.i < len(self.toks) else None

    def take(self) -> tuple[str, str]:
        tok = self.peek()
        if tok is None:
            raise ConditionError(f"condition {self.text!r} ends too early")
        self.i += 1
        return tok

    def expect(self, value: str) -> None:
        tok = self.take()
        if tok[1] != value:
            raise ConditionError(f"condition {self.text!r}: expected {value!r}, found {tok[1]!r}")

    def parse(self) -> Expr:
        expr = self.or_()
        if self.peek() is not None:
            raise ConditionError(f"condition {self.text!r}: unexpected {self.peek()[1]!r}")
        return expr

    def or_(self) -> Expr:
        left = self.and_()
        while self.peek() == ("op", "||"):
            self.take()
            left = Logic("||", left, self.and_())
        return left

    def and_(self) -> Expr:
        left = self.not_()
        while self.peek() == ("op", "&&"):
            self.take()
            left = Logic("&&", left, self.not_())
        return left

    def not_(self) -> Expr:
        if self.peek() == ("op", "!"):
            self.take()
            return Not(self.not_())
        return self.compare()

    def compare(self) -> Expr:
        left = self.primary()
        tok = self.peek()
        if tok is not None and tok[0] == "op" and tok[1] in _COMPARISONS:
            self.take()
            return Compare(tok[1], left, self.primary())
        return left

    def primary(self) -> Expr:
        kind, value = self.take()
        if value == "(":
            inner = self.or_()
            self.expect(")")
            return inner
        if value == "-":
            kind, value = self.take()
            if kind != "num":
                raise ConditionError(f"condition {self.text!r}: '-' must precede a number")
            return Literal(-float(value))
        if kind == "num":
            return Literal(float(value))
        if kind == "str":
            return Literal(bytes(value[1:-1], "utf-8").decode("unicode_escape"))
        if kind == "name":
            low = value.lower()
            if low == "null":
                return Literal(None)
            if low in ("true", "false"):
                return Literal(low == "true")
            return Field(value)
        raise ConditionError(f"condition {self.text!r}: unexpected {value!r}")


def parse_condition(text: str) -> Expr:
    """Read condition text into a syntax tree; raise :class:`ConditionError`."""
    if not isinstance(text, str) or not text.strip():
        raise ConditionError("empty condition")
    return _Reader(text).parse()


def fields_of(expr: Expr) -> set[str]:
    """Field names a condition reads."""
    if isinstance(expr, Field):
        return {expr.name}
    if isinstance(expr, (Compare, Logic)):
        return fields_of(expr.left) | fields_of(expr.right)
    if isinstance(expr, Not):
        return fields_of(expr.operand)
    return set()


def _is_numeric(dtype: T.DataType | None) -> bool:
    return isinstance(dtype, T.NumericType)


def _value(expr: Expr, types: dict[str, T.DataType]) -> tuple[Column, T.DataType | None]:
    if isinstance(expr, Field):
        if types and expr.name not in types:
            raise ConditionError(f"unknown field {expr.name!r}")
        return F.col(expr.name), types.get(expr.name)
    if isinstance(expr, Literal):
        v = expr.value
        if isinstance(v, bool):
            return F.lit(v), T.BooleanType()
        if isinstance(v, float):
            return F.lit(v), T.DoubleType()
        if isinstance(v, str):
            return F.lit(v), T.StringType()
        return F.lit(None), None
    return to_column(expr, types), T.BooleanType()


def to_column(expr: Expr, types: dict[str, T.DataType] | None = None) -> Column:
    """Compile a condition tree into a never-null boolean Column.

    ``types`` maps field names to Spark types; it decides whether a text field
    meets a number literal (always false) and catches unknown fields early.
    """
    types = types or {}
    if isinstance(expr, Logic):
        left, right = to_column(expr.left, types), to_column(expr.right, types)
        return (left & right) if expr.op == "&&" else (left | right)
    if isinstance(expr, Not):
        return ~to_column(expr.operand, types)
    if isinstance(expr, Literal):
        return F.lit(bool(expr.value)) if isinstance(expr.value, bool) else F.lit(False)
    if isinstance(expr, Field):
        col, dtype = _value(expr, types)
        if dtype is not None and not isinstance(dtype, T.BooleanType):
            raise ConditionError(f"field {expr.name!r} is not a boolean")
        return F.coalesce(col, F.lit(False))
    # comparison
    op, left, right = expr.op, expr.left, expr.right
    if isinstance(right, Literal) and right.value is None or isinstance(left, Literal) and left.value is None:
        other = left if isinstance(right, Literal) and right.value is None else right
        if op == "!=" and not (isinstance(other, Literal) and other.value is None):
            return _value(other, types)[0].isNotNull()
        return F.lit(False)
    lcol, ltype = _value(left, types)
    rcol, rtype = _value(right, types)
    mixed = (isinstance(ltype, T.StringType) and _is_numeric(rtype)) or (
        isinstance(rtype, T.StringType) and _is_numeric(ltype)
    )
    if op == "==":
        return F.lit(False) if mixed else F.coalesce(lcol == rcol, F.lit(False))
    if op == "!=":
        return F.lit(True) if mixed else ~lcol.eqNullSafe(rcol)
    if mixed:
        return F.lit(False)
    cmp = {"<": lcol < rcol, "<=": lcol <= rcol, ">": lcol > rcol, ">=": lcol >= rcol}[op]
    return F.coalesce(cmp, F.lit(False))


def condition(text: str | Column, types: dict[str, T.DataType] | None = None) -> Column:
    """A two-valued Column from condition text, or a Column coalesced to false."""
    if isinstance(text, Column):
        return F.coalesce(text, F.lit(False))
    return to_column(parse_condition(text), types)


def present(field: str) -> Column:
    """The field has a value (``field != null``)."""
    return F.col(field).isNotNull()


def agree(a: Column | str, b: Column | str) -> Column:
    """Both sides have a value and are equal; two nulls do not agree."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.coalesce(a == b, F.lit(False))


def check_condition(expr: Expr, schema: set[str]) -> list[str]:
    """Problems that make a condition unfit for a job spec.

    Specs may use field names, ``!= null``, ``==`` between fields, ``||`` and
    ``&&``, and must name only schema fields.
    """
    problems: list[str] = []

    def walk(e: Expr) -> None:
        if isinstance(e, Logic):
            walk(e.left)
            walk(e.right)
        elif isinstance(e, Compare):
            lnull = isinstance(e.left, Literal) and e.left.value is None
            rnull = isinstance(e.right, Literal) and e.right.value is None
            if e.op == "==" and (lnull or rnull):
                problems.append("compares with null using '==', which is always false; use '!= null' to test presence")
            elif e.op == "!=" and (lnull != rnull) and isinstance(e.left if rnull else e.right, Field):
                pass
            elif e.op == "==" and isinstance(e.left, Field) and isinstance(e.right, Field):
                pass
            else:
                problems.append(f"uses the unsupported comparison {e.op!r}")
            for side in (e.left, e.right):
                if isinstance(side, Field) and side.name not in schema:
                    problems.append(f"field {side.name!r} is not in the schema")
        elif isinstance(e, Field):
            problems.append(f"uses the bare field {e.name!r} as a condition")
            if e.name not in schema:
                problems.append(f"field {e.name!r} is not in the schema")
        else:
            problems.append("uses an operator other than '!= null', '==', '||' and '&&'")

    walk(expr)
    return problems


def case_on(key: Column, mapping: dict) -> Column:
    """``CASE key WHEN k1 THEN v1 ...`` from a mapping of values to Columns; null elsewhere."""
    items = list(mapping.items())
    expr = F.when(key == F.lit(items[0][0]), items[0][1])
    for k, v in items[1:]:
        expr = expr.when(key == F.lit(k), v)
    return expr
