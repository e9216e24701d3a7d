"""Column expressions for identifying and classifying clients."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import ascii_lower, nth_word

IDENTITY_FIELDS = ("client_ip", "remote_user", "user_agent")

_OCTET = r"(25[0-5]|2[0-4]\d|[01]?\d?\d)"
ADDRESS_PATTERN = rf"\A{_OCTET}(\.{_OCTET}){{3}}\z"
ROBOT_AGENT_PATTERN = "(?i)bot|crawl"


def visitor_id(separator: str = "") -> Column:
    """Concatenate client IP, remote user and user agent. A null IP becomes the string ``null``.

    Without a separator, IDs of different clients can collide. The default is empty to match the
    ID format used on the visit topic.
    """
    client_ip = F.coalesce("client_ip", F.lit("null"))
    return F.concat_ws(separator, client_ip, "remote_user", "user_agent").alias(
        "visitor_id"
    )


def login_name() -> Column:
    """Return the username, or null if the log has the ``-`` placeholder."""
    return F.when(F.col("remote_user") != "-", F.col("remote_user"))


def agent_family(user_agent: Column) -> Column:
    """Return the lowercased first product name in a user agent, or ``(none)`` if missing."""
    product = ascii_lower(F.substring_index(nth_word(F.ltrim(user_agent), 1), "/", 1))
    return F.when(product.isin("", "-"), "(none)").otherwise(product)


def is_robot_agent(user_agent: Column) -> Column:
    return user_agent.rlike(ROBOT_AGENT_PATTERN)


def is_ipv4_address(client_ip: Column) -> Column:
    """Check whether the value is a dotted-quad IPv4 address with no octet above 255."""
    return client_ip.rlike(ADDRESS_PATTERN)


def network_address(client_ip: Column, prefix_length: int) -> Column:
    """Return the /8, /16 or /24 IPv4 network address without leading zeros, e.g. ``10.1.0.0``."""
    if prefix_length not in (8, 16, 24):
        raise ValueError("the prefix length must be 8, 16 or 24")
    octets = F.split(client_ip, r"\.")
    prefix = [
        F.get(octets, i).try_cast("int").cast("string")
        for i in range(prefix_length // 8)
    ]
    return F.concat_ws(".", *prefix, *[F.lit("0")] * (4 - len(prefix)))
