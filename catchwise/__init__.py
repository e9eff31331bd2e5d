"""catchwise: customer-acquisition analytics on Spark.

From till receipts, customer addresses and a store master, the library finds each
customer's first purchase, attributes it to a sales channel, assigns customers to
benchmark markets and store catchments, and compares monthly new-customer counts
between stores and markets, for one store or for all of them at once.

Every public function takes and returns Spark DataFrames; nothing is collected
to the driver except fixed-size dimension rows (the market list) and scalar
parameters.
"""

__version__ = "0.1.0"
