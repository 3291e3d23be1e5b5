"""Data quality: declarative checks that gate a build, and audits that explain their failures."""
