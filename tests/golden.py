"""Small hand-made star inputs with known answers.  All names, addresses and
amounts here are made up for the tests."""

from datetime import datetime as dt
from decimal import Decimal as D

from starweave.sources.schemas import MART_SCHEMAS, SOURCE_SCHEMAS
from starweave.sources.tables import Mart, Sources

CUSTOMERS = [
    (1, "F", dt(1980, 6, 15), "1 rue A,69001,Lyon,France"),
    (2, "M", dt(1980, 6, 14), "2 rue B, 75001, Paris, France"),
    (3, "F", dt(1955, 3, 1), "3 rue C,,Lyon,France"),
    (4, "M", None, "sans virgule"),
    (5, "F", dt(1990, 1, 1), "5 rue E,69001,Villeurbanne,France"),
    (6, "M", dt(1985, 1, 1), "6 rue F,1000,Bruxelles,Belgique"),
]
PRODUCTS = [
    (10, "Chai.Boissons.The"),
    (11, "Moka.Boissons.Cafe"),
    (12, "Brie.Fromages"),
    (13, "Sel"),
    (14, "Miel..Bio"),
    (15, "Vide."),
    (16, "Chai.Boissons.Infusion"),
]
LOADED = dt(2011, 1, 1)
INVOICES = [
    (100, 1, dt(2009, 6, 20), LOADED),
    (101, 1, dt(2010, 6, 15), LOADED),
    (102, 2, dt(2010, 6, 15), LOADED),
    (103, 3, dt(2009, 12, 31), LOADED),
    (104, 4, dt(2010, 1, 1), LOADED),
    (105, 6, dt(2010, 1, 1), LOADED),
    (106, 1, dt(2010, 6, 15), LOADED),
]
PRICES = [(1, D("10.00"), D("0")), (2, D("20.00"), D("10")), (3, D("5.50"), D("50")), (4, D("8.00"), None)]
LINES = [
    (100, 10, 4, 1),
    (101, 10, 6, 1),
    (106, 10, 6, 1),
    (102, 11, 7, 2),
    (103, 12, 5, 3),
    (104, 13, 5, 4),
    (103, 15, 2, 1),
    (102, 14, 1, 99),
]

MART_CUSTOMERS = [(1, "Nord"), (2, "Sud")]
MART_PRODUCTS = [(1, "Chai", "Boissons"), (2, "Moka", "Boissons"), (3, "Brie", "Fromages")]
MART_TIME = [(1, 2009), (2, 2010), (3, 2011)]
MART_SALES = [
    (1, 1, 1, 2, D("10.00")),
    (1, 2, 1, 1, D("40.00")),
    (2, 3, 1, 12, D("10.00")),
    (1, 1, 2, 5, D("10.00")),
    (2, 3, 2, 5, D("10.00")),
    (2, 2, 3, 1, D("40.00")),
]


def sources(spark, **overrides) -> Sources:
    rows = {
        "customers": CUSTOMERS,
        "products": PRODUCTS,
        "prices": PRICES,
        "invoices": INVOICES,
        "invoice_lines": LINES,
        **overrides,
    }
    return Sources(*(spark.createDataFrame(rows[n], SOURCE_SCHEMAS[n]) for n in SOURCE_SCHEMAS))


def mart(spark) -> Mart:
    rows = [MART_CUSTOMERS, MART_PRODUCTS, MART_TIME, MART_SALES]
    return Mart(*(spark.createDataFrame(r, s) for r, s in zip(rows, MART_SCHEMAS.values())))
