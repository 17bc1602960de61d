"""Job specs: the schema, source, sink and rule tree of one labelling job.

A spec is JSON with four keys::

    {"schema": "id, jr_age, xinan_age, ...",
     "source": "feature_packs, age_group",
     "sink":   "label_store, age_group",
     "rules":  {"rule": "<condition>", "left": {...}, "right": {...}}}

A node without children is a leaf, whose text is one of::

    GeneralRule, <field>, <confidence>
    ModelRule, XGBoost, <vector field>, <catalog model>
    ModelRule, PMML, <catalog model>

Any other node holds a condition (see :mod:`leafline.functions.conditions`). A
missing (or null) child drops the rows routed to it. Specs are small documents
read once on the driver; the tree they describe becomes Column expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Union

from pyspark.sql import Column, DataFrame

from leafline.functions.conditions import ConditionError, check_condition, parse_condition


class SpecError(ValueError):
    """A spec that cannot run; ``problems`` names every reason."""

    def __init__(self, name: str, problems: list[str]):
        super().__init__(f"spec {name!r} cannot run: " + "; ".join(problems))
        self.problems = problems


@dataclass(frozen=True)
class FieldLeaf:
    """Emit the field's value (even null) with a fixed confidence."""

    field: str
    confidence: float


@dataclass(frozen=True)
class ModelLeaf:
    """Score the rows routed here with a catalog model.

    ``kind`` is ``"xgboost"`` (a boosted-tree ensemble over the vector text in
    ``vector``) or ``"pmml"`` (a PMML model over the schema's fields).
    """

    kind: str
    model: str
    vector: str | None = None


@dataclass(frozen=True, eq=False)
class CustomLeaf:
    """A user-supplied labeller: a function from the routed rows to label records.

    ``label`` receives the rows routed to this leaf with all schema fields and
    must return ``id, featureValue, confidenceScore, source``.
    """

    label: Callable[[DataFrame], DataFrame]
    name: str = "custom"


@dataclass(frozen=True, eq=False)
class Branch:
    """Rows where ``condition`` holds go ``left``; all others go ``right``."""

    condition: Union[str, Column]
    left: "Node | None" = None
    right: "Node | None" = None


Leaf = Union[FieldLeaf, ModelLeaf, CustomLeaf]
Node = Union[Branch, Leaf]


@dataclass(frozen=True, eq=False)
class Spec:
    name: str
    schema: tuple[str, ...]
    source: tuple[str, ...]
    sink: tuple[str, ...]
    rules: Node
    text: str = field(default="", repr=False)

    @property
    def fields(self) -> tuple[str, ...]:
        """Schema fields after ``id``, in packed order."""
        return self.schema[1:]

    @property
    def model(self) -> str:
        """The label model name the spec writes (the sink's second item)."""
        return self.sink[1] if len(self.sink) > 1 else self.source[-1]

    @property
    def source_model(self) -> str:
        """The model name of the packed rows the spec reads (the source's second item)."""
        return self.source[1] if len(self.source) > 1 else self.model


#: A decimal number, as in packed fields: no NaN, infinity or digit separators.
NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _items(text: str) -> list[str]:
    return [t.strip() for t in text.split(",")]


def parse_leaf(text: str) -> Leaf:
    """Read leaf text; raise :class:`ValueError` naming what is wrong."""
    items = _items(text)
    kind = items[0].lower()
    if kind == "generalrule":
        if len(items) != 3 or not items[1]:
            raise ValueError(f"leaf {text!r} must be 'GeneralRule, <field>, <confidence>'")
        if not NUMBER.fullmatch(items[2]):
            raise ValueError(f"leaf {text!r} has a confidence that is not a decimal number")
        return FieldLeaf(items[1], float(items[2]))
    if kind == "modelrule":
        model_kind = items[1].lower() if len(items) > 1 else ""
        if model_kind == "xgboost":
            if len(items) != 4 or not items[2] or not items[3]:
                raise ValueError(f"leaf {text!r} must be 'ModelRule, XGBoost, <vector field>, <model>'")
            return ModelLeaf("xgboost", items[3], items[2])
        if model_kind == "pmml":
            if len(items) != 3 or not items[2]:
                raise ValueError(f"leaf {text!r} must be 'ModelRule, PMML, <model>'")
            return ModelLeaf("pmml", items[2])
        raise ValueError(f"leaf {text!r} names an unknown model kind")
    raise ValueError(f"leaf {text!r} names an unknown rule kind")


def _node(obj, problems: list[str], path: str) -> Node | None:
    if obj is None:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("rule"), str):
        problems.append(f"node {path} has no rule text")
        return None
    text = obj["rule"]
    left, right = obj.get("left"), obj.get("right")
    if left is None and right is None:
        try:
            return parse_leaf(text)
        except ValueError as e:
            problems.append(f"node {path}: {e}")
            return None
    if not text.strip():
        problems.append(f"node {path} has children but no condition")
    return Branch(text, _node(left, problems, path + ".left"), _node(right, problems, path + ".right"))


def _read(name: str, text: str) -> tuple[Spec | None, list[str]]:
    problems: list[str] = []
    try:
        doc = json.loads(text)
    except (TypeError, ValueError) as e:
        return None, [f"spec is not JSON: {e}"]
    if not isinstance(doc, dict):
        return None, ["spec is not a JSON object"]
    missing = [k for k in ("schema", "source", "sink", "rules") if k not in doc]
    if missing:
        return None, [f"spec lacks key {k!r}" for k in missing]
    if not all(isinstance(doc[k], str) for k in ("schema", "source", "sink")):
        return None, ["schema, source and sink must be text"]
    schema = tuple(_items(doc["schema"]))
    if not schema or schema[0] != "id":
        problems.append("the schema's first field is not 'id'")
    rules = _node(doc["rules"], problems, "rules")
    spec = Spec(name, schema, tuple(_items(doc["source"])), tuple(_items(doc["sink"])), rules, text)
    return spec, problems


def check_tree(node: Node | None, schema: set[str], catalog: dict[str, str] | None) -> list[str]:
    """Problems in a tree's conditions and leaves against the schema and model catalog.

    ``catalog`` maps model names to their kind (``xgboost`` or ``pmml``); when
    it is None, model names are not checked.
    """
    problems: list[str] = []
    stack: list[tuple[Node | None, str]] = [(node, "rules")]
    while stack:
        n, path = stack.pop()
        if n is None:
            continue
        if isinstance(n, Branch):
            if isinstance(n.condition, str) and n.condition.strip():
                if "(" in n.condition:
                    problems.append(f"condition at {path}: uses parentheses")
                try:
                    expr = parse_condition(n.condition)
                    problems.extend(f"condition at {path}: {p}" for p in check_condition(expr, schema))
                except ConditionError as e:
                    problems.append(f"condition at {path}: {e}")
            stack.append((n.right, path + ".right"))
            stack.append((n.left, path + ".left"))
        elif isinstance(n, FieldLeaf):
            if n.field not in schema:
                problems.append(f"leaf at {path}: field {n.field!r} is not in the schema")
        elif isinstance(n, ModelLeaf):
            if n.vector is not None and n.vector not in schema:
                problems.append(f"leaf at {path}: field {n.vector!r} is not in the schema")
            if catalog is not None:
                if n.model not in catalog:
                    problems.append(f"leaf at {path}: model {n.model!r} is not in the model catalog")
                elif catalog[n.model] != n.kind:
                    problems.append(f"leaf at {path}: model {n.model!r} is a {catalog[n.model]} model, not {n.kind}")
    return problems


def validate_spec(name: str, text: str, catalog: dict[str, str] | None = None) -> list[str]:
    """Every reason the spec cannot run; empty when it is valid."""
    spec, problems = _read(name, text)
    if spec is None:
        return problems
    return problems + check_tree(spec.rules, set(spec.schema), catalog)


def parse_spec(name: str, text: str, catalog: dict[str, str] | None = None) -> Spec:
    """Read and check a spec; raise :class:`SpecError` listing all problems."""
    spec, problems = _read(name, text)
    if spec is not None:
        problems = problems + check_tree(spec.rules, set(spec.schema), catalog)
    if problems or spec is None:
        raise SpecError(name, problems)
    return spec


def leaves(node: Node | None) -> list[Leaf | None]:
    """Leaves in pre-order, left before right; ``None`` marks a dropping child.

    Position ``k - 1`` in this list is the leaf numbered ``k``. Iterative, so
    long chains of branches do not hit Python's recursion limit.
    """
    out: list[Leaf | None] = []
    stack: list[Node | None] = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, Branch):
            stack.append(n.right)
            stack.append(n.left)
        else:
            out.append(n)
    return out


def with_confidences(document: dict, confidences: dict[int, float]) -> dict:
    """A copy of a spec document whose field leaves, by number (see :func:`leaves`), have new confidences."""
    number = 0

    def copy(node: dict | None) -> dict | None:
        nonlocal number
        if node is not None and (node.get("left") is not None or node.get("right") is not None):
            return {**node, "left": copy(node.get("left")), "right": copy(node.get("right"))}
        number += 1
        if node is None or number not in confidences:
            return node
        kind, field_name, _ = _items(node["rule"])
        return {**node, "rule": f"{kind}, {field_name}, {confidences[number]!r}"}

    return {**document, "rules": copy(document["rules"])}
