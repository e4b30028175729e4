"""A brute-force sequential model of the catalog rules, used as the reference in tests.

It applies commands one at a time in ascending seq, exactly as the rules are stated, with plain
Python dictionaries as tables.  It is only meant for the small inputs tests build or read.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

PENDING, CREATED, UPDATED = "PENDING", "CREATED", "UPDATED"


def uid(seed: str) -> str:
    """MD5 of the UTF-8 seed laid out as a version-3 UUID, without namespace."""
    b = bytearray(hashlib.md5(seed.encode("utf-8")).digest())
    b[6] = (b[6] & 0x0F) | 0x30
    b[8] = (b[8] & 0x3F) | 0x80
    h = b.hex()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def e(x):
    return "" if x is None else x


def brand_key(v) -> str:
    return e(v.get("name"))


def category_key(v) -> str:
    return e(v.get("name")) + ":" + e(v.get("parent"))


@dataclass
class Model:
    brands: dict = field(default_factory=dict)
    categories: dict = field(default_factory=dict)
    products: dict = field(default_factory=dict)
    changelog: dict = field(default_factory=lambda: {"brand": [], "category": [], "product": []})
    audit: list = field(default_factory=list)
    enriched: list = field(default_factory=list)
    lookups: dict = field(default_factory=lambda: {"brand": [], "category": []})

    def _simple(self, entity, table, key_of, seq, key, value):
        if value is None:
            if key is None:
                self.audit.append((entity, seq, "null_record", None))
                return
            self.changelog[entity].append((seq, key, None))
            table.pop(key, None)
            self.audit.append((entity, seq, "deleted", key))
            return
        k = key_of(value)
        found = k in table
        winner = table[k] if found else value
        self.lookups[entity].append((seq, k, found, dict(winner)))
        if winner.get("status") == PENDING:
            out = dict(winner, status=CREATED)
            table[k] = out
            self.changelog[entity].append((seq, k, out))
            self.audit.append((entity, seq, "created", k))
        else:
            self.audit.append((entity, seq, "exists" if found else "not_pending", k))

    def _product(self, seq, key, value):
        if value is None:
            if key is None:
                self.audit.append(("product", seq, "null_record", None))
                return
            self.changelog["product"].append((seq, key, None))
            self.products.pop(key, None)
            self.audit.append(("product", seq, "deleted", key))
            return
        b = self.brands.get(e((value.get("brand") or {}).get("name")))
        if b is None:
            self.audit.append(("product", seq, "unknown_brand", None))
            return
        c = self.categories.get(category_key(value.get("category") or {}))
        if c is None:
            self.audit.append(("product", seq, "unknown_category", None))
            return
        v = dict(value, brand=dict(b), category=dict(c))
        self.enriched.append((seq, v))
        if v.get("status") != PENDING:
            self.audit.append(("product", seq, "not_pending", None))
            return
        up_key = e(v.get("id"))
        d = uid(e(v.get("name")) + ":" + e(b.get("name")))
        do_update = up_key in self.products
        do_create = d not in self.products
        if do_update:
            out = dict(v, status=UPDATED)
            self.products[up_key] = out
            self.changelog["product"].append((seq, up_key, out))
        if do_create:
            out = dict(v, id=d, status=CREATED)
            self.products[d] = out
            self.changelog["product"].append((seq, d, out))
        outcome = {(True, True): "updated_and_created", (True, False): "updated", (False, True): "created"}.get(
            (do_update, do_create), "rejected"
        )
        self.audit.append(("product", seq, outcome, None))

    def apply(self, entity: str, seq: int, key, value) -> None:
        if entity == "brand":
            self._simple("brand", self.brands, brand_key, seq, key, value)
        elif entity == "category":
            self._simple("category", self.categories, category_key, seq, key, value)
        else:
            self._product(seq, key, value)


def run(commands: dict, prior: dict | None = None) -> Model:
    """``commands[entity]`` is a list of (seq, key, value) rows; copies of a seq act once."""
    m = Model()
    if prior:
        m.brands.update({k: dict(v) for k, v in prior.get("brand", {}).items()})
        m.categories.update({k: dict(v) for k, v in prior.get("category", {}).items()})
        m.products.update({k: dict(v) for k, v in prior.get("product", {}).items()})
    rows = {}
    for entity, log in commands.items():
        for seq, key, value in log:
            rows.setdefault((seq, entity), (entity, seq, key, value))
    for _, (entity, seq, key, value) in sorted(rows.items(), key=lambda kv: kv[0][0]):
        m.apply(entity, seq, key, value)
    return m
