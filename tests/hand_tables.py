"""Small hand-made input tables whose report results were worked out by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from complaintlens.sources.tables import RAW_ACTIVE_CUSTOMERS, RAW_COMPLAINTS, RAW_SERVICE_COSTS

RECEIVED = dt.datetime(2014, 1, 1)

COMPLAINTS = [
    ("1", "1/3/13", "Phone", "Savings", "Login", "2", "5"),
    ("2", "1/9/13", "Email", "Savings", "Login", "4", "3"),
    ("3", "1/12/13", "Phone", "Savings", "Transfer", "4", "2"),
    ("4", "1/20/13", "Chat", "Savings", "Transfer", "6", "4"),
    ("5", "1/28/13", "Email", "Savings", "Fees, other", "3", "2"),
    ("6", "2/2/13", "Chat", "Savings", "Login", "3", "3"),
    ("7", "2/14/13", "Branch", "Savings", "Transfer", "1", "3"),
    ("8", "10/1/13", "Branch", "Savings", "Login", "0", "5"),
    ("9", "1/7/13", "Phone", "Mortgage", "Transfer", "8", "1"),
    ("10", "2/8/13", "Email", "Mortgage", "Escrow", "5", "0"),
    ("11", "1/15/13", "Chat", "Brokerage", "Login", "2", "4"),
]

CUSTOMERS = [
    ("Savings", "40", "1/13"),
    ("Savings", "89", "2/13"),
    ("Savings", "400", "10/13"),
    ("Mortgage", "9", "1/13"),
    ("Mortgage", "10", "2/13"),
    ("Mortgage", "50", "10/13"),
    ("Travel", "5", "2/13"),
]

COSTS = [
    ("Savings", "Login", "5"),
    ("SAVINGS", "Transfer", "15"),
    ("Savings", "Statement", "20"),
    ("Mortgage", "Transfer", "7"),
    ("Mortgage", "Escrow", "4"),
]


def complaints(spark, rows=COMPLAINTS):
    full = [
        tuple(list(r) + [None] * (7 - len(r)))[:7] + ("hand.csv", i + 2, RECEIVED)
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, RAW_COMPLAINTS)


def customers(spark, rows=CUSTOMERS):
    return spark.createDataFrame(rows, RAW_ACTIVE_CUSTOMERS)


def costs(spark, rows=COSTS):
    return spark.createDataFrame(rows, RAW_SERVICE_COSTS)
