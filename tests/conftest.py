import math
import os
import tempfile

import pytest

from monthend.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=8, partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="monthend-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    """The small copy of the tables with NULLs, repeats and repeated keys."""
    return os.path.join(data_root, "odd")


def tmp_folder():
    return tempfile.mkdtemp(prefix="monthend-test-")


def normalise(rows, digits=6):
    """Rows as sortable tuples: floats rounded, NaN and None alike."""
    out = []
    for r in rows:
        t = []
        for v in r:
            if v is None or (isinstance(v, float) and math.isnan(v)):
                t.append((0, ""))
            elif isinstance(v, float):
                t.append((1, round(v, digits) + 0.0))
            elif isinstance(v, (list, tuple)):
                t.append((2, tuple(round(x, digits) if isinstance(x, float) else x for x in v)))
            else:
                t.append((3, str(v)))
        out.append(tuple(t))
    return sorted(out)
