import random
import os
import re

import pytest
from tests.conftest import read

SEP, QUOTE, ESCAPE = ';"\\'


def split_count(line: str) -> int:
    """Number of fields of ``line``: ``;`` outside double quotes separates;
    inside quotes a backslash escapes the next character; a quote that does
    not close the field (not followed by ``;`` or the end) turns the rest of
    the field into plain text up to the next ``;``."""
    n = len(line)
    i = 0
    fields = 0
    while True:
        fields += 1
        if i < n and line[i] == QUOTE:
            i += 1
            while i < n:
                ch = line[i]
                if ch == ESCAPE and i + 1 < n:
                    i += 2
                    continue
                if ch == QUOTE:
                    if i + 1 >= n:
                        i = n
                    elif line[i + 1] == SEP:
                        i += 1
                    else:
                        j = line.find(SEP, i + 1)
                        i = n if j < 0 else j
                    break
                i += 1
        else:
            j = line.find(SEP, i)
            i = n if j < 0 else j
        if i < n and line[i] == SEP:
            i += 1
            continue
        return fields


NAMES = [
    ("A.EMPRECSV", True, "empresas"), ("A.SOCIOCSV", True, "socios"), ("a.emprecsv", False, None),
    ("A.EMPRECSV.bak", False, None), ("sub/A.EMPRECSV", False, None), ("SOCIO.EMPRECSV", True, "socios"),
    ("empresas.CSV", True, "empresas"), ("OTHER.CSV", True, None), ("notes.txt", False, None),
]


def _py_lines(content: bytes):
    text = content.decode("latin-1")
    text = re.sub(r"(\r\n|\r|\n)\Z", "", text)
    return re.split(r"\r\n|\r|\n", text)


SNAPSHOTS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SNAPSHOTS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def landed(spark, folder):
    return [r.asDict() for r in read(spark, folder, "landed_files").collect()]


@pytest.mark.parametrize("line,fields", [
    ('"1";"AÇÃO";"x"', 3), ('"2";"";', 3), ('"3";"a;b";"y"', 3), ('"4";"short"', 2), ('"5";"a";"b";"extra"', 4),
    ('"6";"a ""q"" b";"z"', 3), ('"7";"ends\\";"z"', 2), ('"8";"two', 2), ('"10";"a \\"q\\" b";"z"', 3),
])
def test_split_count_cases(line, fields):
    assert split_count(line) == fields
