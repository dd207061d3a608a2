-- uses: all_volume_bonuses
SELECT * FROM all_volume_bonuses
WHERE period IN ('January 2026 M', 'February 2026 M', 'March 2026 M', 'April 2026 M')
