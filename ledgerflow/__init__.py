"""ledgerflow: Spark-native cleansing, rule labelling and synthesis of bank transactions.

Layers::

    accounts --generate--> raw (15 cols + arrival) --cleanse--> cleansed (18) --rules--> curated (22)

Every operator is a ``DataFrame -> DataFrame`` (or ``-> Column``) function built from
Spark built-ins, so Catalyst plans, prunes and pushes down across the whole chain.
"""

__version__ = "0.1.0"
