"""ordwise: customer and order analytics on Spark.

Reads customer and order-line feeds, cleans them, rolls lines up to orders,
keeps a customers and an orders table current batch by batch, and reports
repeat customers, monthly order trends, regional revenue and top spenders.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
