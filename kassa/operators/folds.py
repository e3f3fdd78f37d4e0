"""Ordered folds per key, for requests whose verdict depends on earlier verdicts.

A stock change is refused when it would take the balance below zero, and a
refused change moves nothing, so a later smaller change may pass.  A status
move is legal or not depending on the status left by earlier moves.  These
are folds over each key's requests in ``seq`` order; different keys are
independent and run in parallel.

The fold is written as Spark sees it best: hash-partition on the key, sort
within partitions by ``(key, seq)``, and stream the partition through
``mapInPandas``.  A key's rows are contiguous, may span several Arrow
batches, and the running state is carried from batch to batch, so no key is
ever collected into one in-memory group: a busy key costs time on one task,
never memory.  Spark's sort spills to disk when a partition is large.

Each Arrow batch is turned into plain column lists once; a kernel then runs
over an index range ``[start, end)`` of one key and appends its output to
shared column lists, so the per-key cost is a few Python operations, not a
pandas frame per key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

INT32_MAX = 2**31 - 1


class Kernel(Protocol):
    outputs: tuple[str, ...]

    def run(self, cols: dict[str, list], start: int, end: int, state: object, out: dict[str, list]) -> object: ...


def _values(series: pd.Series) -> list:
    """Column values as Python objects with None for nulls (NaN included)."""
    values = series.tolist()
    if series.dtype.kind == "f":
        return [None if (v is None or math.isnan(v)) else int(v) if float(v).is_integer() else v for v in values]
    if series.dtype.kind in "iub":
        return values
    return [None if (v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v))) else v for v in values]


def fold_by_key(
    df: DataFrame,
    key: str,
    order: list[str],
    kernel: Kernel,
    schema: StructType,
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``kernel`` over each key's rows in ``order``; keys must be non-null."""
    from kassa.session import ship_package

    columns = schema.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        started = False
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            cols = {c: _values(pdf[c]) for c in pdf.columns}
            keys = cols[key]
            out: dict[str, list] = {c: [] for c in columns}
            n = len(keys)
            s = 0
            while s < n:
                k = keys[s]
                e = s + 1
                while e < n and keys[e] == k:
                    e += 1
                if not (started and s == 0 and k == current):
                    state = None
                state = kernel.run(cols, s, e, state, out)
                current, started = k, True
                s = e
            if out[columns[0]]:
                yield pd.DataFrame(out, columns=columns)

    ship_package(df.sparkSession)
    parts = df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    return parts.sortWithinPartitions(key, *order).mapInPandas(run, schema)


class StockKernel:
    """Signed stock changes against a running balance that may not go below zero.

    Input columns: ``start_balance`` (the key's opening balance, on every
    row), ``change_amount``, ``pre_error`` (a failure decided before the
    balance is looked at) and ``post_error`` (one decided after it).  A row
    with no error is accepted and moves the balance.
    """

    def __init__(self, passthrough: tuple[str, ...] = ()):
        self.passthrough = passthrough
        self.outputs = ("seq", "accepted", "error_code", "balance_after", *passthrough)

    def run(self, cols, start, end, state, out):
        bal = cols["start_balance"][start] if state is None else state
        errs, oks, afters = [], [], []
        pre, post, chg = cols["pre_error"], cols["post_error"], cols["change_amount"]
        for i in range(start, end):
            nb = None
            if pre[i] is not None:
                err = pre[i]
            elif bal + chg[i] < 0:
                err = "NEGATIVE_STOCK"
            elif bal + chg[i] > INT32_MAX:
                err = "BALANCE_OVERFLOW"
            else:
                err = post[i]
            if err is None:
                nb = bal = bal + chg[i]
            errs.append(err), oks.append(err is None), afters.append(nb)
        out["seq"].extend(cols["seq"][start:end])
        out["accepted"].extend(oks)
        out["error_code"].extend(errs)
        out["balance_after"].extend(afters)
        for c in self.passthrough:
            out[c].extend(cols[c][start:end])
        return bal


class AllocationKernel:
    """Whether each order line fits the stock left at its request's turn, as far as that is known.

    Input columns: ``stock`` and ``least`` (the most and the least that can be
    left at the key's first row), ``quantity``, ``known`` (the line is known to
    fit) and ``unsure`` (lines of the request not yet known to fit).  ``fits``
    is true, false, or NULL when it depends on open requests.  A request unsure
    of this line alone is served exactly when the line fits, which narrows the
    bounds for later ones.
    """

    outputs = ("seq", "product_id", "segment", "quantity", "stock", "fits")

    def run(self, cols, start, end, state, out):
        least, most = (cols["least"][start], cols["stock"][start]) if state is None else state
        quantity, known, unsure = cols["quantity"], cols["known"], cols["unsure"]
        for i in range(start, end):
            q, alone = quantity[i], unsure[i] == 1 and not known[i]
            if q > most:
                out["fits"].append(False)
                continue
            sure = q <= least
            out["fits"].append(True if sure or known[i] else None)
            least = max(least - q, 0)
            if alone:
                most = most - q if sure else max(most - q, q - 1)
        for c in ("seq", "product_id", "segment", "quantity", "stock"):
            out[c].extend(cols[c][start:end])
        return least, most


class StatusKernel:
    """Order status moves; a rejected move leaves the status as it was.

    Input columns: ``start_status`` and ``to_status`` (both normalised).
    """

    outputs = ("seq", "from_status", "new_status", "error_code")

    def __init__(self, moves: dict[str, tuple[str, ...]]):
        self.moves = moves

    def run(self, cols, start, end, state, out):
        cur = cols["start_status"][start] if state is None else state
        to_col = cols["to_status"]
        for i in range(start, end):
            to = to_col[i]
            out["from_status"].append(cur)
            if to is not None and (to == cur or to in self.moves.get(cur, ())):
                cur = to
                out["error_code"].append(None)
            else:
                out["error_code"].append("ILLEGAL_TRANSITION")
            out["new_status"].append(cur)
        out["seq"].extend(cols["seq"][start:end])
        return cur


class CancelKernel:
    """Cancellation of an order: allowed from pending or shipped, once."""

    outputs = ("seq", "error_code")
    cancellable = ("pending", "shipped")

    def run(self, cols, start, end, state, out):
        cur = cols["start_status"][start] if state is None else state
        for _ in range(start, end):
            if cur in self.cancellable:
                out["error_code"].append(None)
                cur = "cancelled"
            else:
                out["error_code"].append("NOT_CANCELLABLE")
        out["seq"].extend(cols["seq"][start:end])
        return cur


class ReturnKernel:
    """Returns against the lines of one order.

    The key's rows hold the order's lines first (``kind`` 0: line id,
    quantity, returned so far, order status, order date), then its return
    requests (``kind`` 1) in ``seq`` order.  A return is checked against the
    status and the outstanding units left by earlier requests; once no line
    has units outstanding the order becomes ``returned``.
    """

    outputs = ("seq", "error_code", "return_date", "returned_total", "order_closed")

    def run(self, cols, start, end, state, out):
        if state is None:
            state = {"status": None, "lines": {}, "order_date": None}
        lines = state["lines"]
        kind, ids, qty, ret = cols["kind"], cols["order_detail_id"], cols["quantity"], cols["returned_quantity"]
        for i in range(start, end):
            if kind[i] == 0:
                lines[ids[i]] = [qty[i], ret[i] or 0]
                state["status"] = cols["status"][i]
                state["order_date"] = cols["order_date"][i]
                continue
            line = lines.get(ids[i])
            code = cols["pre_error"][i]
            rdate = cols["req_date"][i]
            if code is None:
                if line is None:
                    code = "UNKNOWN_LINE"
                elif state["status"] != "delivered":
                    code = "NOT_DELIVERED"
                elif qty[i] > (line[0] or 0) - line[1]:
                    code = "EXCEEDS_OUTSTANDING"
                elif state["order_date"] is not None and rdate < state["order_date"]:
                    code = "RETURN_BEFORE_ORDER"
            out["seq"].append(cols["seq"][i])
            out["error_code"].append(code)
            if code is not None:
                out["return_date"].append(None)
                out["returned_total"].append(None)
                out["order_closed"].append(False)
                continue
            line[1] += qty[i]
            closed = all(v[1] >= (v[0] or 0) for v in lines.values())
            if closed:
                state["status"] = "returned"
            out["return_date"].append(rdate)
            out["returned_total"].append(line[1])
            out["order_closed"].append(closed)
        return state


LINE_FIELDS = ["order_id", "product_id", "quantity", "unit_price", "line_rate", "returned_quantity", "return_date"]


class LineChangeKernel:
    """Inserts, updates and deletes of one order line, in ``seq`` order.

    The key's rows hold the exported line first (``kind`` 0, if it exists)
    and then its changes (``kind`` 1).  One output row per change: the
    verdict, the orders it touched, and the line as it stands after the
    change (``exists_after`` false once deleted).  An insert takes the given
    rate unless it is NULL or 0, in which case ``band_rate`` applies; an
    update keeps the line's current rate unless a non-zero rate is given.
    """

    outputs = ("seq", "order_detail_id", "error_code", "old_order_id", "new_order_id", "exists_after", *LINE_FIELDS)

    def run(self, cols, start, end, state, out):
        line = state
        for i in range(start, end):
            row = {f: cols[f][i] for f in LINE_FIELDS}
            if cols["kind"][i] == 0:
                line = row
                continue
            op = cols["op"][i]
            code = None
            old_order = line["order_id"] if line is not None else None
            new_order = None
            if op not in ("insert", "update", "delete"):
                code = "BAD_OP"
            elif op == "insert":
                if line is not None:
                    code = "DUPLICATE_LINE"
                else:
                    rate = cols["given_rate"][i]
                    row["line_rate"] = rate if (rate is not None and rate != 0) else cols["band_rate"][i]
                    line = row
                    new_order = row["order_id"]
            elif line is None:
                code = "UNKNOWN_LINE"
            elif op == "update":
                rate = cols["given_rate"][i]
                row["line_rate"] = rate if (rate is not None and rate != 0) else line["line_rate"]
                line = row
                new_order = row["order_id"]
            else:
                line = None
            out["seq"].append(cols["seq"][i])
            out["order_detail_id"].append(cols["order_detail_id"][i])
            out["error_code"].append(code)
            out["old_order_id"].append(old_order if (code is None and op != "insert") else None)
            out["new_order_id"].append(new_order)
            out["exists_after"].append(line is not None)
            for f in LINE_FIELDS:
                out[f].append(line[f] if line is not None else None)
        return line
