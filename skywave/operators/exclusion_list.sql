-- Distinct excluded names trimmed of spaces, NULL and empty left out.
SELECT DISTINCT trim(sat_name, ' ') AS sat_name FROM sat_exclusions
WHERE sat_name IS NOT NULL AND trim(sat_name, ' ') <> ''
