"""Reading landed gzip files, with cut-off ones made up for the test."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from heatgrid.sources.landing import listed_files, read_landed

NODE = "SubNetwork=ONRM,ManagedElement=MS0001"
NAME = "A20261115.0015+0300-0030+0300_{}_statsfile.xml.gz"


def land(folder: str, path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(folder + path), exist_ok=True)
    with open(folder + path, "wb") as out:
        out.write(data)


def test_cut_off_files_hide_no_others(spark, scratch):
    texts = {
        "MS0001": "<a>\r\n  \u00e9</a>\n\n", "empty": "", "blank": " \n", "not xml": "<a><b>", "a b%20+": "\ufeffx",
    }
    for key, text in texts.items():
        land(scratch, f"/landing/pm/m1/{NODE}/{NAME.format(key)}", gzip.compress(text.encode()))
    whole = gzip.compress(("<x>" + "0123456789" * 5000).encode())
    for key, size in (("half", len(whole) // 2), ("no end mark", len(whole) - 8), ("head", 5)):
        land(scratch, f"/landing/pm/m2/SubNetwork=RNCE-MOS1,MeContext=D1/{NAME.format(key)}", whole[:size])
    land(scratch, f"/landing/pm/m2/SubNetwork=RNCE-MOS1,MeContext=D1/{NAME.format('no gzip')}", b"<plain/>" * 9)
    land(scratch, "/elsewhere/file.gz", gzip.compress(b"z"))
    rows = read_landed(spark, scratch).collect()
    assert len({r.file_id for r in rows}) == len(rows) == 10
    by_key = {r.path.split("+0300_")[-1].removesuffix("_statsfile.xml.gz"): r for r in rows}
    slot = dt.datetime(2026, 11, 14, 21, 15)
    for key, text in texts.items():
        r = by_key[key]
        assert (r.xml, r.status, r.enm, r.du_type) == (text, "ok", "m1", "BB")
        assert r.path == f"/landing/pm/m1/{NODE}/{NAME.format(key)}"
    for key in ("half", "no end mark", "head", "no gzip"):
        assert tuple(by_key[key])[2:4] + tuple(by_key[key])[5:6] + (by_key[key].status,) == ("m2", "DUW", None, "unreadable")
    spark_slot = {str(r.slot) for r in rows if r.enm}
    assert len(spark_slot) == 1 and spark_slot == {str(spark.createDataFrame([(slot.replace(tzinfo=dt.timezone.utc),)], "t timestamp").first().t)}
    other = by_key["/elsewhere/file.gz"]
    assert (other.slot, other.enm, other.du_type, other.xml) == (None, None, None, "z")


def test_files_are_listed_by_tasks(spark, scratch):
    """No plan holds a list of the landed files, which would come together on the driver."""
    for server in ("m1", "m2"):
        for i in range(20):
            land(scratch, f"/landing/pm/{server}/{NODE}/{NAME.format(i)}", gzip.compress(b"<a/>"))
    land(scratch, f"/landing/pm/m1/{NODE}/.{NAME.format('hidden')}", gzip.compress(b"<a/>"))
    land(scratch, f"/landing/pm/m1/{NODE}/{NAME.format('begun')}", b"")
    rows = read_landed(spark, scratch)
    assert not [f for f in rows.inputFiles() if f.endswith(".gz")]
    assert rows.where("status = 'ok' and xml = '<a/>'").count() == rows.count() == 40
    listed = listed_files(spark, scratch)
    assert listed.count() == 40 and not [f for f in listed.inputFiles() if f.endswith(".gz")]
