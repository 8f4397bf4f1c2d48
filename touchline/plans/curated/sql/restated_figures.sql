-- uses: reported_figures
-- A second name for the figures, under which they can be taken over other matches.
FROM reported_figures
