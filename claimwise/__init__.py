"""claimwise: a Spark-native claims warehouse and KPI engine.

Raw claim, encounter and provider extracts are cleaned, modelled as a star schema
(one claim-grain fact and four dimensions), stored, and reported on. Every step is
a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
