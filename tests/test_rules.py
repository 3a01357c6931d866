"""Golden cases for the parsing and measuring rules, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from heatgrid.functions.sites import register_site_code, region_code, site_code
from heatgrid.functions.slots import slot_for_run, slot_label
from heatgrid.operators import inventory as I
from heatgrid.operators import sfp


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_site_code_examples(spark):
    got = one_column(spark, ["MS0001_L", "MO10002", "x_MR123456", "ms0001", "MS001"], site_code)
    assert got == ["MS0001", "MO0002", "MR2345", None, None]


def test_register_code_and_region(spark):
    assert one_column(spark, ["БС MS0001 и MO0002", "12345", None], register_site_code) == ["MS0001", None, None]
    assert one_column(spark, ["Центр", " СВ", "ЮЗ", "Север"], region_code) == ["CNT", None, "SWS", None]


def test_slot_for_run_examples(spark):
    # Local times 00:00-00:06 pick 23:30 of the day before, 00:07-00:21 pick 23:45, 00:22-00:36 pick 00:00.
    base = dt.datetime(2026, 11, 14, 21, 0, tzinfo=dt.timezone.utc)  # 00:00 local time
    runs = [base + dt.timedelta(minutes=m) for m in (0, 6, 7, 21, 22, 36)]
    df = spark.createDataFrame([(r,) for r in runs], "t timestamp")
    labels = [r[0] for r in df.select(slot_label(slot_for_run(F.col("t")))).collect()]
    assert labels == ["20261114.2330", "20261114.2330", "20261114.2345", "20261114.2345", "20261115.0000", "20261115.0000"]


BB_FILE = """<?xml version="1.0"?>
<measCollecFile><fileHeader><fileSender localDn="SubNetwork=1,ManagedElement=MS0001"/></fileHeader>
<measData><managedElement localDn="MS0001"/>
<measInfo measInfoId="PM=1,PmGroup=FieldReplaceableUnit">
<measValue measObjLdn="ManagedElement=MS0001,Equipment=1,FieldReplaceableUnit=RRU-1"><r p="2">9,9</r></measValue>
<measValue measObjLdn="ManagedElement=MS0001,Equipment=1,FieldReplaceableUnit=BB-1"><r p="1">5</r></measValue>
<measValue measObjLdn="ManagedElement=MS0001,Equipment=1,FieldReplaceableUnit=BB-1"><r p="2">2, 3,-1</r></measValue>
</measInfo>
<measInfo measInfoId="PM=1,PmGroup=SfpModule">
<measValue measObjLdn="ManagedElement=MS0001,FieldReplaceableUnit=BB-1,SfpModule=1"><r p="1">1415</r><r p="2">7</r></measValue>
<measValue measObjLdn="ManagedElement=MS0001,FieldReplaceableUnit=BB-10,SfpModule=2"><r p="1">1502</r></measValue>
<measValue measObjLdn="ManagedElement=MS0001,FieldReplaceableUnit=BB-2,SfpModule=1"><r p="1">1100</r></measValue>
<measValue measObjLdn="ManagedElement=MS0001,FieldReplaceableUnit=BB-1,SfpModule=3"><r p="1">0</r></measValue>
</measInfo>
<measInfo measInfoId="PM=1,PmGroup=SfpModule">
<measValue measObjLdn="ManagedElement=MS0001,FieldReplaceableUnit=BB-1,SfpModule=9"><r p="1">1001</r></measValue>
</measInfo>
</measData></measCollecFile>"""

DUW_FILE = """<?xml version="1.0"?>
<mdc><md><neid><nedn>SubNetwork=1,MeContext=MO0007x</nedn></neid>
<mi><mts>20261115</mts><gp>900</gp><mt>pmA</mt><mt>pmB</mt><mt>pmCabinetTemperature</mt><mt>pmC</mt><mt>pmD</mt>
<mv><moid>Cabinet=1</moid><r>1</r><r>2</r><r>3</r><r>4</r><r>1030, 1031,-1</r></mv></mi></md></mdc>"""


def files_frame(spark, rows):
    # Made-up counter files.
    schema = "file_id bigint, slot timestamp, enm string, du_type string, path string, xml string, landed_at timestamp"
    t = dt.datetime(2026, 11, 15, 12, 0)
    return spark.createDataFrame([(i, t, "m1", k, f"/p/{i}", x, t) for i, k, x in rows], schema)


def test_inventory_struct_rules(spark):
    # Made-up export rows.
    lines = [
        "MS0001|1|BB-1|{productionDate=2019, productName=N, productNumber=P, productRevision=R, serialNumber=S}",
        "MO0002|1|1|1|{productionDate=2020, productName=A=B, productNumber=P, productRevision=R, serialNumber=S1, serialNumber=S2}",
        "MC0003|1|FAN-1|null",
        "MR0004|1|BB-1|{productionDate=2019, productName=N, productNumber=P, productRevision=R}",
        "MS0005|1|BB-1|{productionDate=2019, broken, productNumber=P, productRevision=R, serialNumber=S}",
        "ms0006|1|BB-1|{productionDate=2019, productName=N, productNumber=P, productRevision=R, serialNumber=S}",
    ]
    df = spark.createDataFrame([("m1", "fru_data", x) for x in lines], "enm string, query string, line string")
    got = sorted(tuple(r) for r in I.inventory_struct_parse(df).collect())
    assert got == [
        ("MC0003", "FAN-1", "ND", "ND", "ND", "ND", "ND"),
        ("MO0002", "DU", "S2", "2020", "P", "A", "R"),
        ("MS0001", "BB-1", "S", "2019", "P", "N", "R"),
    ]
    reasons = sorted((r["line"][:6], r["reason"]) for r in I.inventory_rejects(df).collect())
    assert reasons == [("MR0004", "missing_key"), ("MS0005", "bad_pair")]


def test_inventory_flat_example(spark):
    # Made-up export row.
    df = spark.createDataFrame(
        [("m1", "aux_unit_attrs", "MC0003|1|2|RRU-1|20190505|N3|P3|R3|S3")], "enm string, query string, line string"
    )
    assert [tuple(r) for r in I.inventory_flat_parse(df).collect()] == [
        ("MC0003", "2 RRU-1", "S3", "20190505", "P3", "N3", "R3")
    ]


def test_sfp_dump_rows(spark):
    # Made-up module dump.
    text = "+---+\n| Vendor Name | ACME OPTICS |\n| Temperature (C) | 41 |\n| Temperature (C) | N/A |\n| Temperature (C) | 37 |"
    df = spark.createDataFrame([("RBS 6000", "MS0001", "NET1", text)], "product_name string, logical_name string, network string, text string")
    rows = [tuple(r) for r in sfp.sfp_dump_attributes(df).collect()]
    assert rows[0] == ("MS0001", 2, "V", "ACME")
    assert [r[2] for r in rows] == ["V", "T", "T", "T"]
    assert [tuple(r) for r in sfp.sfp_dump_min_temperature(df).collect()] == [("MS0001", 37.0)]
