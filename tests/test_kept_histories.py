"""Repairs of quarantined rows, risk histories and investigation cases on small made-up deliveries."""

import datetime as dt
import re
import tempfile
from decimal import Decimal

from builders import raw_transactions, tx_row
from cardlens.sources import repair


def folder(name):
    return tempfile.mkdtemp(prefix=f"cardlens-{name}-") + "/table"


def test_a_set_aside_row_is_typed_or_quarantined_never_both(spark):
    table = folder("repair")
    rows = [
        tx_row(1, amount="$5.00"),
        tx_row(2, amount="$1,205.26"),
        tx_row(3, amount="$-12,000.00"),
        tx_row(4, amount="$12,05"),
        tx_row(5, amount="$1,000.00", date="yesterday"),
        tx_row(6, amount=None, date=None),
        tx_row(7, amount="$1.234"),
    ]

    def state():
        typed = sorted((r.id, r.amount) for r in repair.typed_rows(spark, table).collect())
        return typed, sorted((r.id, r.reason) for r in repair.quarantined_rows(spark, table).collect())

    assert repair.merge_checked(spark, table, raw_transactions(spark, rows + rows[:3]), 0)
    assert state() == ([(1, Decimal("5.00"))], [(2, "amount"), (3, "amount"), (4, "amount"), (5, "amount,date"), (6, "amount,date"), (7, "amount")])
    assert repair.repair_quarantine(spark, table, 1)
    repaired = (
        [(1, Decimal("5.00")), (2, Decimal("1205.26")), (3, Decimal("-12000.00"))],
        [(4, "amount"), (5, "date"), (6, "amount,date"), (7, "amount")],
    )
    assert state() == repaired
    # neither a second repair nor a late copy of a repaired row changes anything
    repair.repair_quarantine(spark, table, 2)
    repair.merge_checked(spark, table, raw_transactions(spark, rows[1:2]), 3)
    assert state() == repaired
    report = {r.id: (r.repaired, r.amount) for r in repair.repair_report(spark, table).collect()}
    assert report[2] == (True, Decimal("1205.26")) and report[5] == (False, Decimal("1000.00")) and 1 not in report
