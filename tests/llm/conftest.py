from hypothesis import HealthCheck, settings

# Disable timing checks: Spark competes for CPU, so per-example run times are unreliable.
settings.register_profile(
    "beside spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside spark")
