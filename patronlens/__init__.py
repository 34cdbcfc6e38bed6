"""Profile, classify and segment a retailer's customers on Apache Spark.

The packages, in dependency order:

* ``runtime``: the Spark session, the shared working directory, caching and concurrent actions;
* ``functions``: column expressions;
* ``operators``: table-agnostic DataFrame transformations and models;
* ``sources``: reading and writing tables;
* ``plans`` and ``streaming``: the batch and streaming jobs over the customer tables;
* ``cli``: the command-line interface;
* ``llm``: optional operators that prepare a text corpus for training language models.
"""

__version__ = "0.2.0"
