"""Deployment settings, passed explicitly or read from `SKYTALLY_*` environment variables."""

import os


class MissingSettingError(ValueError):
    """Raised when a required setting is missing."""


def get_env_var_name(name: str) -> str:
    return f"SKYTALLY_{name.upper()}"


def get_optional(name: str, value: str | None = None) -> str | None:
    """Return `value`, falling back to the setting's environment variable, or None if both are unset or empty."""
    return value or os.environ.get(get_env_var_name(name)) or None


def required(name: str, value: str | None = None) -> str:
    """Resolve a setting like `get_optional`, but raise if it is missing so the job fails before touching any data."""
    resolved_value = get_optional(name, value)
    if resolved_value is None:
        raise MissingSettingError(
            f"the setting '{name}' is missing: pass it or set {get_env_var_name(name)}"
        )
    return resolved_value
