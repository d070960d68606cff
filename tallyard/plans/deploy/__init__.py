"""Jobs that process environment deployment files: workflow code, plugins and requirements."""

from tallyard.plans.deploy.fleet import deploy_folders, environment_deploy
from tallyard.plans.deploy.plugins import (
    archive_members,
    plugin_install,
    plugin_upload_changes,
)
from tallyard.plans.deploy.requirements import (
    requirement_pin_conflicts,
    requirements_bundle,
    requirements_check,
)
from tallyard.plans.deploy.workflows import (
    workflow_file_discovery,
    workflow_folder_sync,
)

__all__ = [
    "archive_members",
    "deploy_folders",
    "environment_deploy",
    "plugin_install",
    "plugin_upload_changes",
    "requirement_pin_conflicts",
    "requirements_bundle",
    "requirements_check",
    "workflow_file_discovery",
    "workflow_folder_sync",
]
