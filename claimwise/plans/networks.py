"""Care networks: groups of providers linked through the patients they share.

The encounters define a bipartite graph whose nodes are patients and providers and
whose edges join the patient and provider of a visit. A network is a connected
component of that graph; it is named after its smallest provider id, so a provider's
network stays the same when unrelated parts of the graph change.

A patient links all of their providers, so linking each of these to the patient's smallest
provider id gives the same networks. The graph rounds then run over the providers alone, of
which there are far fewer than patients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.functions import null_if_missing
from claimwise.operators.components import connected_components
from claimwise.session import stored

def patient_provider_networks(encounters_raw: DataFrame) -> DataFrame:
    """One row per provider: its network and the network's provider and patient counts.

    Rows with a missing patient or provider id add no edge; ids are compared exactly.
    Repeated visits of a pair are reduced to one by a map-side-combined distinct.
    """
    visits = stored(encounters_raw.select(
        null_if_missing("patient_id").alias("patient_id"),
        null_if_missing("provider_id").alias("provider_id"),
    ).where(F.col("patient_id").isNotNull() & F.col("provider_id").isNotNull()).distinct(), "visit-pairs")
    patients = visits.groupBy("patient_id").agg(F.min("provider_id").alias("first_provider"))
    links = stored(visits.join(patients, "patient_id").select("provider_id", "first_provider").distinct(), "provider-links")
    networks = stored(connected_components(links, "provider_id", "first_provider").select(
        F.col("node").alias("provider_id"), F.col("component").alias("network")), "networks")
    n_patients = (
        patients.groupBy(F.col("first_provider").alias("provider_id")).agg(F.count(F.lit(1)).alias("patients"))
        .join(networks, "provider_id").groupBy("network").agg(F.sum("patients").alias("patients"))
    )
    n_providers = networks.groupBy("network").agg(F.count(F.lit(1)).alias("providers"))
    return (
        networks.join(n_providers, "network").join(n_patients, "network")
        .select("provider_id", "network", "providers", "patients")
    )
