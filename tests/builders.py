"""Small hand-made source tables for edge-case tests (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from vetload.sources.tables import SCHEMAS

D = Decimal
T = dt.datetime


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def edge_tables(spark):
    """Source tables covering the extract's edge cases; see test_extracts for each case."""
    company = frame(spark, "company", [(1, "RB"), (2, "BL"), (3, None)])
    groups = frame(spark, "product_group", [
        (10, "Seccao", "Cardiologia"), (11, "Seccao", "Imagem"), (12, "Seccao", "Anestesia"),
        (13, "Seccao", "Geral"), (20, "Familia", "Consulta"), (21, "Familia", "Exames"),
        (22, "Familia", "Cirurgia"), (30, "SubFamilia", "Sub")])
    product = frame(spark, "product", [
        (1001, "CON-1", "Consulta Clube", 13, 20, 30),
        (2001, "RX-1", "Raio X", 11, 21, 30),
        (3001, "ANE-1", "Anestesia geral", 12, 21, 30),
        (4001, "CIR-1", "Cirurgia cardiaca", 10, 22, 30),
        (5001, "NP-1", "Sem preco", 11, 21, 30),
        (6001, "VAC-1", "Vacina", 13, 21, 30)])
    price = frame(spark, "price_list", [
        (1001, 1, D("100.00"), D("80.00")), (2001, 1, D("50.00"), None), (3001, 1, D("70.00"), None),
        (4001, 1, D("900.00"), None), (6001, 1, D("30.00"), None), (1001, 2, D("110.00"), D("90.00"))])
    client = frame(spark, "client", [(1, "00000000", None), (7, "01234-567", "Centro")])
    animal = frame(spark, "animal", [(100, 7, "Cao"), (200, 7, "Gato")])
    d = T(2023, 3, 1)
    header = frame(spark, "doc_header", [
        (1, "FAT", "A", 1, "F", d, T(2023, 3, 1, 10, 0, 5), 7, 100, 1, 1),
        (2, "FAT", "A", 2, "A", d, T(2023, 3, 1, 10, 0, 5), 7, 100, 1, 1),
        (3, "FAT", "A", 3, None, d, T(2023, 3, 1, 10, 0, 5), 7, 100, 1, 1),
        (4, "ORC", "A", 4, "F", d, T(2023, 3, 1, 10, 0, 5), 7, 100, 1, 1),
        (5, "fat ", "A", 5, "p", d, T(2023, 3, 1, 10, 0, 5), 7, 100, 1, 1),
        (6, "FAT", "A", 6, "F", d, T(2023, 3, 1, 10, 0, 5), 7, 100, 2, 1),
        (7, "FAT", None, 7, "F", d, T(2023, 3, 1, 10, 0, 5), 7, 100, 1, 1),
        (8, "FAT", "A", 8, "F", d, T(2023, 3, 1, 10, 0, 5), 7, 999, 1, 1),
        (9, "FAT", "A", 9, "F", T(2031, 1, 1), T(2023, 3, 1, 10, 0, 5), 7, 100, 1, 1),
        (10, "FAT", "A", 10, "F", T(2022, 12, 31), T(2022, 12, 31, 9, 0), 7, 100, 1, 1),
        (11, "FAT", "B", 11, "F", d, T(2023, 3, 1, 10, 0, 5), 1, None, 1, 1),
        (12, "FAT", "B", 12, "F", d, T(2023, 3, 1, 10, 0, 20), 1, None, 1, 1),
        (13, "FAT", "C", 13, "F", T(2024, 6, 10, 9, 0), T(2024, 6, 10, 9, 0), 7, 100, 1, 1),
        (14, "FAT", "C", 14, "F", T(2023, 1, 31), T(2023, 1, 31, 23, 59, 45), 7, 100, 1, 1),
        (15, "FAT", "C", 15, "F", T(2023, 1, 2), T(2022, 12, 30, 8, 0), 7, 100, 1, 1),
    ])
    q1, q2 = D("1.000"), D("2.000")
    lines = frame(spark, "doc_line", [
        (1, "P", 1001, 200, 501, q2, D("100.00"), D("160.00"), D("0.00")),
        (1, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (1, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (1, "T", None, None, None, q1, D("0.00"), None, D("0.00")),
        (1, "P", 3001, 200, None, q1, D("70.00"), D("70.00"), D("0.00")),
        (1, "P", 4001, 200, None, q1, D("900.00"), None, D("0.00")),
        (1, "P", 5001, 200, None, q1, D("10.00"), D("10.00"), D("0.00")),
        (1, "P", 6001, 200, None, q1, D("30.00"), D("30.00"), D("0.00")),
        (2, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (3, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (4, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (5, "p", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (6, "P", 1001, 200, None, q1, D("100.00"), D("100.00"), D("0.00")),
        (7, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (8, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (9, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (10, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (11, "P", 2001, 300, 511, q1, D("50.00"), D("50.00"), D("0.00")),
        (12, "P", 2001, 300, 512, q1, D("50.00"), D("50.00"), D("0.00")),
        (13, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (14, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (15, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
        (99, "P", 2001, 200, None, q1, D("50.00"), D("50.00"), D("0.00")),
    ])
    cart = frame(spark, "cart_line", [(501, T(2023, 3, 1, 11, 0, 0, 500000)),
                                      (511, T(2023, 3, 1, 12, 0)), (512, T(2023, 3, 1, 12, 0))])
    return {"company": company, "product_group": groups, "product": product, "price_list": price,
            "client": client, "animal": animal, "doc_header": header, "doc_line": lines, "cart_line": cart}
