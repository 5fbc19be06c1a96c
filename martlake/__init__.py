"""martlake: a Spark-native lakehouse for marketplace order extracts.

Raw CSV deliveries are checked, landed as all-string tables stamped with a
load date, cast to declared types with rows missing a required key set
aside in quarantine, and published as order and order-item facts with
customer, seller and product dimensions.  Reports and models over the
published layers live beside the pipeline.  Every step is a DataFrame or
Spark SQL plan; nothing passes rows through the Python driver.
"""

__version__ = "0.1.0"
