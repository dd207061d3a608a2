from hypothesis import HealthCheck, settings

# Use deterministic examples, and disable time limits because Spark may be competing for CPU.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")
