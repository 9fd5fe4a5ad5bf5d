# Every delivered or stored row in this module is made up for the test, including the
# deliberately broken values (bad dates, `oops` totals, missing-value tokens).
import json

from salesmart.__main__ import main
from salesmart.sources.store import SalesStore

HEADER = "transaction_id,sale_date,customer_id,gender,age,product_category,quantity,price_per_unit,total_amount"


def test_command_line_runs_one_load(spark, tmp_path, capsys):
    delivery = tmp_path / "retail_0001.csv"
    delivery.write_text(
        "\n".join(
            [
                HEADER,
                "1,2024-01-01,C1,male,30,toys,2,5.00,10.00",
                "1,2024-01-01,C1,male,30,toys,2,5.00,10.00",
                "2,2024-01-02,NA,female,40,books,1,8.00,8.00",
                "3,2024-01-03,C3,female,40,books,1,8.00,8.00",
            ]
        )
        + "\n"
    )
    store = tmp_path / "store"
    main(["--input", str(delivery), "--store", str(store), "--run-timestamp", "2025-01-01 06:00:00"])
    result = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert result["rows_inserted"] == 2
    assert result["duplicate_rows_dropped"] == 1 and result["rows_dropped_null_required"] == 1
    assert result["latest_date"] == "2024-01-03"
    assert sorted(r.transaction_id for r in SalesStore(str(store)).read_facts(spark).collect()) == [1, 3]
