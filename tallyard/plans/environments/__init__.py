"""Environment configuration jobs: settings, startup scripts, packages and connections."""

from tallyard.plans.environments.connections import (
    connection_endpoints,
    masked_connection_extras,
    password_encryption,
    rotate_password_store,
)
from tallyard.plans.environments.packages import (
    package_dependency_closure,
    package_version_history,
    version_audit,
)
from tallyard.plans.environments.readiness import (
    environment_readiness,
    requirements_install_plan,
)
from tallyard.plans.environments.settings import (
    database_endpoints,
    effective_settings,
    masked_settings,
    settings_drift,
)
from tallyard.plans.environments.startup import (
    masked_startup_variables,
    startup_script_check,
    startup_time_report,
)

__all__ = [
    "connection_endpoints",
    "database_endpoints",
    "effective_settings",
    "environment_readiness",
    "masked_connection_extras",
    "masked_settings",
    "masked_startup_variables",
    "package_dependency_closure",
    "package_version_history",
    "password_encryption",
    "requirements_install_plan",
    "rotate_password_store",
    "settings_drift",
    "startup_script_check",
    "startup_time_report",
    "version_audit",
]
