from clustermill.cli import main

main()
