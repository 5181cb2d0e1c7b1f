"""Synthetic retail dataset, small enough that all expected values were calculated by hand."""

from __future__ import annotations

from tests.support import write_text
from tillhouse.warehouse.loading import CsvInputs

PRODUCTS = """\
product_id,product_name,product_price,supplier_id,supplier_name,store_id,store_name
1,Kettle,20.00$,10,Acme,1,North
2,Laptop,"$1,299.99",20,"Volt, Inc.",2,South
3,Kettle,25.50$,20,"Volt, Inc.",2,South
4,Lamp,N/A,10,Acme,1,North
5,Unsold,9.99$,10,Acme,1,North
"""

CUSTOMERS = """\
customer_id,customer_name,gender
100,Customer A,Female
101,Customer B,Male
102,Customer C,Female
"""

# Eight valid orders, followed by one deliberately invalid order per rejection reason.
FIRST_BATCH = """\
order_id,order_date,product_id,quantity,customer_id,time_id
1,2019-01-04 09:00:00,1,2,100,1
2,2019-01-06 02:30:00 PM,1,1,100,2
3,2019-06-30 23:59:59,2,1,101,3
4,2019-07-01 00:00:00,3,4,101,4
5,2019-12-30 10:00:00,2,2,100,5
6,2021-01-01 08:00:00,1,3,101,6
7,2019-03-02 12:00:00,3,2,100,7
8,2019-09-05 12:00:00,2,1,101,8
9,2019-03-02 12:00:00,99,1,100,7
10,2019-03-02 12:00:00,1,1,999,7
11,not-a-date,1,1,102,9
12,2019-03-02 12:00:00,1,two,100,7
13,2019-03-02 12:00:00,4,1,100,7
14,2019-09-05 12:00:00
1,2019-09-05 12:00:00,3,1,101,8
"""

# A new order that reuses time_id 1 for a different date, and a duplicate of a loaded order.
SECOND_BATCH = """\
order_id,order_date,product_id,quantity,customer_id,time_id
15,2020-02-29 10:00:00,1,1,100,1
3,2019-06-30 23:59:59,2,1,101,3
"""


def write_inputs(
    input_dir, transactions=FIRST_BATCH, products=PRODUCTS, customers=CUSTOMERS
):
    write_text(input_dir / "transactions" / "first.csv", transactions)
    return CsvInputs(
        str(input_dir / "transactions"),
        write_text(input_dir / "products.csv", products),
        write_text(input_dir / "customers.csv", customers),
    )
