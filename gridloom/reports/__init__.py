"""Reports on the national data and the translated model, intended for modelers."""
