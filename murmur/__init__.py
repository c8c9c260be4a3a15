"""murmur: Spark-native curation, training-set preparation, evaluation, intake routing
and drift monitoring for bilingual (English/Hindi) customer complaints.

Every operator is a DataFrame -> DataFrame (or Column -> Column) function, so the whole
job is one lazy logical plan that Catalyst optimises and Spark distributes.
"""

__version__ = "0.1.0"
