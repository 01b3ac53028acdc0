"""ledgerscore: behavioural profiles and 0-1000 credit scores for lending-protocol wallets.

The package turns a ledger of lending transactions into one feature row per
wallet, fits or applies a segmentation model (standardisation, principal
components and k-means), ranks the segments into score bands and scores every
wallet.  All work is expressed as Spark DataFrame plans so that it partitions
and shuffles across a cluster; only model-sized tables ever reach the driver.

Subpackages:

* ``functions``  column expressions (payload parsing, time, numeric guards)
* ``sources``    declared schemas, ledger readers, model store, score sinks
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs and the named queries built from them
* ``streaming``  continuously updated wallet scores
"""

__version__ = "0.1.0"
