import io
import os
import re
import zipfile

import pytest
from tests.conftest import read


def _good(name):
    return "EMPRECSV" in name.upper() or "SOCIOCSV" in name.upper()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in read(spark, folder, "archives").collect()]


def _open(content):
    try:
        zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
        for i in zf.infolist():
            if _good(i.filename):
                zf.read(i)
        return zf
    except Exception:
        return None


def test_skipped_names_brute_force(spark, folder, rows):
    from cadastral.plans.jobs import skipped_landing_names

    def reason(name):
        if "/" in name or not name.endswith((".CSV", ".SOCIOCSV", ".EMPRECSV")):
            return "undiscovered"
        if "SOCIO" not in name.upper() and "EMPRE" not in name.upper():
            return "unrouted"
        return None

    files = read(spark, folder, "landed_files")
    want = {("landed", None, r.path, reason(r.path)) for r in files.select("path").collect() if reason(r.path)}
    for a in rows:
        zf = _open(a["content"])
        if zf is None:
            continue
        want |= {("archive", a["path"], i.filename, reason(i.filename)) for i in zf.infolist()
                 if _good(i.filename) and reason(i.filename)}
    got = {tuple(r) for r in skipped_landing_names(files, read(spark, folder, "archives")).collect()}
    assert got == want and want


def _zip(*members, encrypted=False):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    data = bytearray(buffer.getvalue())
    if encrypted:  # the flag alone makes readers ask for a password
        data[6] |= 1
        data[data.index(b"PK\x01\x02") + 8] |= 1
    return bytes(data)
