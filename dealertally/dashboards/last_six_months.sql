-- uses: monthly_labels
SELECT period FROM monthly_labels WHERE month_start BETWEEN DATE '2025-11-01' AND DATE '2026-04-01'
