import os
import tempfile

import pytest

from tessera.__main__ import main, resolve
from tessera.plans import ledger


def test_resolve_names_jobs_only():
    assert resolve("ledger.closing_balance_job") is ledger.closing_balance_job
    with pytest.raises(SystemExit):
        resolve("ledger.monthly_closing_balances")
    with pytest.raises(SystemExit):
        resolve("os.system")


def test_cli_writes_a_new_folder(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "balances")
    main(["ledger.closing_balance_job", os.path.join(data_root, "sf0.01"), out])
    assert spark.read.parquet(out).count() == ledger.closing_balance_job(spark, os.path.join(data_root, "sf0.01")).count()
    with pytest.raises(Exception):
        main(["ledger.closing_balance_job", os.path.join(data_root, "sf0.01"), out])
