"""Jobs that detect attacks and malware in the log and analyze relationships between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsrollup.jobs.inputs import Data, Inputs
from dnsrollup.operators import site_graphs, threats
from dnsrollup.operators.labels import resolve_labels


def domain_traffic_spikes(spark: SparkSession, data: Data) -> DataFrame:
    """Detect five-minute slots where a domain's traffic spikes relative to the preceding hour."""
    return threats.detect_spikes(Inputs(spark, data).lookups())


def fast_flux_domains(spark: SparkSession, data: Data) -> DataFrame:
    """Detect domains whose answers rotate through many IPs across many networks within a day."""
    return threats.detect_fast_flux(Inputs(spark, data).lookups())


def tunnel_suspects(spark: SparkSession, data: Data) -> DataFrame:
    """Detect possible DNS tunnels: clients querying many long, distinct subdomains of one site."""
    return threats.detect_tunnels(Inputs(spark, data).site_lookups())


def periodic_lookups(spark: SparkSession, data: Data) -> DataFrame:
    """Detect possible malware beaconing: clients querying one domain at regular intervals."""
    return threats.detect_beacons(Inputs(spark, data).lookups())


def lookalike_sites(
    spark: SparkSession, data: Data, popular_sites: int = 100
) -> DataFrame:
    """Detect possible typosquatting: sites one typo away from a popular site."""
    return threats.detect_typosquats(Inputs(spark, data).site_lookups(), popular_sites)


def similar_audience_sites(
    spark: SparkSession, data: Data, min_similarity: float = 0.5, min_clients: int = 5
) -> DataFrame:
    """Find site pairs with highly overlapping client sets, such as the domains of one botnet."""
    lookups_df = Inputs(spark, data).site_lookups()
    return site_graphs.similar_audiences(lookups_df, min_similarity, min_clients)


def hosting_components(spark: SparkSession, data: Data) -> DataFrame:
    """Find the connected components of sites linked by shared servers."""
    site_addresses_df = site_graphs.site_addresses(Inputs(spark, data).site_answers())
    return site_graphs.hosting_clusters(site_addresses_df)


def site_navigation_rank(spark: SparkSession, data: Data) -> DataFrame:
    """Rank sites by centrality in the graph of clients' site-to-site transitions."""
    return site_graphs.navigation_rank(Inputs(spark, data).site_lookups())


def site_risk_propagation(
    spark: SparkSession, data: Data, steps: int = site_graphs.RISK_STEPS
) -> DataFrame:
    """Propagate risk from known malicious sites to unlabelled sites that share their servers."""
    inputs = Inputs(spark, data)
    site_addresses_df = site_graphs.site_addresses(inputs.site_answers())
    return site_graphs.spread_risk(
        site_addresses_df, resolve_labels(inputs.table("domain_labels")), steps
    )
