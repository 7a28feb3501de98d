-- uses: points, class_plots
SELECT * FROM class_plots
